"""Documents that are a known licence text, by the digest of a canonical form, and lines that name a licence."""

from __future__ import annotations

from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.common import read_table

# Spellings that licence matching treats as the same word.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "authorise": "authorize", "authorised": "authorized", "favour": "favor", "judgement": "judgment",
    "non infringement": "noninfringement", "organisation": "organization",
    "whilst": "while", "wilful": "willful", "copyright owner": "copyright holder", "https": "http",
}

# Whole texts of common short licences; longer ones are files in licence_texts.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ZERO_BSD = ISC.replace(", provided that the above copyright notice and this permission notice appear in all copies", "")
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{0} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{2}
THIS SOFTWARE IS PROVIDED BY {3} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {4} BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
NO_ENDORSEMENT = """{} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
BSD_PARTIES = [
    ("the copyright holders and contributors", "the copyright holder or contributors"),
    ("the copyright holders and contributors", "the copyright holders or contributors"),
    ("the regents and contributors", "the regents or contributors"), ("the author", "the author"),
    ("the authors", "the authors"), ("the author and contributors", "the author or contributors"),
    ("the authors and contributors", "the authors or contributors"),
]

# Notices that the licences ask to put at the top of a file.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
GNU_HEADER = """This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General
Public License as published by the Free Software Foundation, either version {2} of the License, or (at your option)
any later version.
This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details.
You should have received a copy of the GNU {1}General Public License along with this {0}{3}"""
GNU_ENDS = [
    ". If not, see http://www.gnu.org/licenses/.", "; if not, see http://www.gnu.org/licenses/.",
    "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "; if not, write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
]
GNU_KINDS = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
             ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]

TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"], "ISC": ["ISC License", "The ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"], "Zlib": ["zlib License", "The zlib License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"],
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Names in lines such as "Licensed under the MIT License", in canonical form without "the" and "license".
NOTICE_NAMES = {
    "mit": "MIT", "isc": "ISC", "0bsd": "0BSD", "zlib": "Zlib", "unlicense": "Unlicense", "wtfpl": "WTFPL",
    "bsd": "BSD", "bsd 2 clause": "BSD-2-Clause", "simplified bsd": "BSD-2-Clause", "bsd 3 clause": "BSD-3-Clause",
    "new bsd": "BSD-3-Clause", "apache": "Apache", "apache 2 0": "Apache-2.0", "apache 2": "Apache-2.0",
    "boost software": "BSL-1.0", "boost software 1 0": "BSL-1.0", "bsl 1 0": "BSL-1.0", "cc0": "CC0-1.0",
    "cc0 1 0": "CC0-1.0", "sil open font": "OFL-1.1", "sil open font 1 1": "OFL-1.1", "ofl 1 1": "OFL-1.1",
    "cddl 1 0": "CDDL-1.0", "artistic 2 0": "Artistic-2.0",
} | {
    f"{name} {number}".replace(".", " ").strip(): f"{short}-{float(number)}" if number else short
    for short, names, numbers in [
        ("GPL", ["gnu general public", "gnu gpl", "gpl"], ["", "1", "1.0", "2", "2.0", "3", "3.0"]),
        ("LGPL", ["gnu lesser general public", "gnu lgpl", "lgpl"], ["", "2.1", "3", "3.0"]),
        ("LGPL", ["gnu library general public"], ["2", "2.0"]),
        ("AGPL", ["gnu affero general public", "gnu agpl", "agpl"], ["", "3", "3.0"]),
        ("MPL", ["mozilla public", "mpl"], ["", "1.1", "2.0"]), ("EPL", ["eclipse public", "epl"], ["", "1.0", "2.0"]),
    ] for name, number in product(names, numbers)
} | {
    f"{name} {number}".replace(".", " ").strip(): f"CC-{kind.upper()}{number and '-'}{number}"
    for kind, words in {
        "by": "attribution", "by-sa": "attribution sharealike", "by-nc": "attribution noncommercial",
        "by-nd": "attribution noderivatives", "by-nc-sa": "attribution noncommercial sharealike",
        "by-nc-nd": "attribution noncommercial noderivatives"}.items()
    for name in (f"cc {kind.replace('-', ' ')}", f"creative commons {words}")
    for number in ("", "2.0", "2.5", "3.0", "4.0")
}
NOTICE = (r"(?m)^[^\p{L}\n]*(?:(?:this [a-z]+ is )?(?:licen[cs]ed|released|distributed|published|(?:made )?available) under"
          r"|spdx-licen[cs]e-identifier:) ((?:[^\n.;(]|\.(?=\d)){1,120})")


def known_licences() -> list[tuple[str, str]]:
    """(name, text) of whole licences and of their standard file headers, in the wordings that are in use."""
    texts = [("MIT", MIT), ("ISC", ISC), ("0BSD", ZERO_BSD), ("Apache-2.0", APACHE_HEADER), ("MPL-2.0", MPL_HEADER)]
    for (by, liable), marks in product(BSD_PARTIES, (["1.", "2.", "3."], ["(1)", "(2)", "(3)"], ["a.", "b.", "c."], ["*"] * 3)):
        for name, third in (("BSD-2-Clause", ""), ("BSD-3-Clause", NO_ENDORSEMENT.format(marks[2]))):
            texts.append((name, BSD.format(marks[0], marks[1], third, by, liable)))
    for (name, kind, version), what, end in product(GNU_KINDS, ("program", "library", "file", "software"), GNU_ENDS):
        texts.append((name, GNU_HEADER.format(what, kind, version, end)))
    for file in sorted(files("tabspark.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").split("__")[0], file.read_text(encoding="utf-8")
        texts.append((name, text))
        if END_OF_TERMS in text:  # the advice on how to apply the licence is often left out
            texts.append((name, text[:text.index(END_OF_TERMS)]))
            texts.append((name, text[:text.index(END_OF_TERMS)] + END_OF_TERMS))
    return texts + [(name, f"{title}\n{text}") for name, text in texts for title in TITLES.get(name, [])]


# What follows "copyright" in the sentences of licences, where a line may break before it, and not in a notice.
IN_SENTENCES = (
    r"(?:notices?|holders?|owners?|ownership|laws?|and|or|licen[sc]es?|permissions?|on|of|in|is|are|if|for|to|that|under|"
    r"treaty|treaties|statements?|disclaimers?|interests?|rights?|resulting|including|doctrines?|protection|infringement|"
    r"the\s+(?:software|library|program|work))\b")
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n©]*(?:copyright\b(?=\s*(?:\(c\)|©|\d|:)|[^\S\n]+[\[{<]|[^\S\n]+(?!" + IN_SENTENCES + r")\p{L})|©|"
    r"\(c\)\s*\d{4})[^\n]*$")

# Parts of copyright lines that also go where a text has lost its line breaks.
FREE_STANDING = r"\ball\s+rights\s+reserved\b|\bcopyright\s+[\[{]yyyy[\]}]\s+[\[{]name\s+of\s+copyright\s+owner[\]}]"


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines or reserved rights, words only, one spelling each.

    A copyright line starts with the word or sign and goes on with a year, a
    name or a blank for them; sentences that mention copyright inside a
    paragraph stay, however their lines break.
    """
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    text = F.regexp_replace(text, FREE_STANDING, " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENT.items():
        text = F.regexp_replace(text, rf"\b{spelling}\b", usual)
    return text


def notices(text: Column) -> Column:
    """Names of the licences that lines of the text put it under, sorted, each once."""
    said = F.regexp_extract_all(F.lower(text), F.lit(NOTICE), F.lit(1))
    keys, names = (F.array(*map(F.lit, part)) for part in (NOTICE_NAMES.keys(), NOTICE_NAMES.values()))

    def named(line: Column) -> Column:
        words = F.regexp_replace(canonical(line), r"\b(?:the|terms of|conditions of|license|version|v(?=\s?\d)|international)\b", " ")
        words = F.trim(F.regexp_replace(F.regexp_replace(words, r"\bv(?=\d)", " "), " +", " "))
        return F.get(names, F.array_position(keys, words).cast("int") - 1)

    return F.array_sort(F.array_distinct(F.filter(F.transform(said, named), lambda name: name.isNotNull())))


def licence_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, digest of the canonical text, the licence of ``known`` (name, text) that the whole text is, or null, and notices.

    Null and empty texts match nothing; repeated rows are listed each; of
    licences with equal texts the first name counts. ``notices`` names the
    licences that single lines put the text under.
    """
    digests = known.select("name", F.sha2(canonical(F.col("text")), 256).alias("digest")).groupBy("digest").agg(
        F.min("name").alias("licence"))
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.sha2(canonical(text), 256).alias("digest"), notices(text).alias("notices")).join(
        digests, "digest", "left").select("doc_id", "digest", "licence", "notices")


def licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document's whole text is, if any, and those that its lines name."""
    known = spark.createDataFrame(known_licences(), "name string, text string")
    return licence_matches(read_table(spark, tables_dir, "documents"), known)
