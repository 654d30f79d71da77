"""Licence texts found by the digest of their canonical form.

Canonical text has lower case, no copyright lines, one spelling of words that licences
write in several ways, and single spaces for everything but letters and digits. Whole
documents and their single lines are looked up by digest among known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.common import staged, table

#: Words with one meaning and several spellings.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization", "favour": "favor", "whilst": "while", "https": "http"}
_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF '
    "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
    "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR "
    "IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. "
)
_CONTRIBUTORS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, "
    "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
#: Short licences in full, and the notices that stand for long ones.
KNOWN = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
        "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
        "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        f"copyright notice and this permission notice appear in all copies. {_AS_IS}"
    ],
    "0BSD": [f"Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. {_AS_IS}"],
    "BSD-2-Clause": [_REDISTRIBUTION + _CONTRIBUTORS],
    "BSD-3-Clause": [_REDISTRIBUTION + _ENDORSEMENT + _CONTRIBUTORS],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU General Public License, version 2."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.", "Licensed under the GNU Lesser General Public License, version 3."],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.", "Licensed under the GNU Lesser General Public License, version 2.1."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.", "This work is licensed under the Mozilla Public License, version 2.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
}
#: Digests of long licences' full canonical texts, with and without the appendix on how to apply them.
WHOLE = {
    "Apache-2.0": [
        "e87dea5078ce2faaea46d3475af18d30a5c0ac0f09425b60b3e0c6569f72f8d2",
        "f45538b138cf9aea39fa205de037a0bede8305e68281650e7ab809a8b3ebb2f0",
        "37599287c15c2f2ec060c3c3b55bdf69e3bc7a8aeeb9cd57e18800088789538a",
    ],
    "GPL-3.0": [
        "9085ee283b8c84517846c5acafee37391c28bb825b7ecec4aaa90768f2f283b0",
        "92f86bbf16b3c7beaf4c1a82ea5d81b358634e9123c8790121ec9fe76310a506",
        "1d243e2f686217287f22005b96a11843e555353b8f4a92eea0ec5f532d924007",
        "607c705f9768e313af3bc7846c6815e61bce971f831a5fd61344a150e8f32b08",
        "69a19fa00710a84d83ec8e9bb9b15c7f42c9598b02028ac43f385e2eb740206b",
        "27c7d4a052cb5b68f1b41c3fa933ce9796ace78aeed0819833b4f8102a6eb47b",
    ],
    "GPL-2.0": [
        "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821",
        "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34",
        "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808",
        "aa997bc1c3422ccdc7ccabdc6f9aaa9ce2ebeed7be208887d2b13ff901326c75",
        "c2eea7a9d82a254e540a96d8107801d93d00bcef2742a78b7e8e8d0c0efcbd1c",
        "031ce0347a7bfaa9fea9fb34dc0def0f70d366e9b6aeab50cf9537178d0d9d50",
    ],
    "GPL-1.0": [
        "9e12a40a9b22c45d116f19e1746b08ea0b853519de3e03ceb780f2a36d5f388c",
        "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc",
        "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70",
    ],
    "LGPL-3.0": [
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ],
    "LGPL-2.1": [
        "5ddd6039d3b090c51328879800301dd19b1ad99e14d00f3c6f221ab45a32db57",
        "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4",
        "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df",
    ],
    "LGPL-2.0": [
        "289c8b47fa0ec7e5f22cd33d32feaa06f015b0f2fdb9ad916979b1011ca8c015",
        "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260",
        "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2",
    ],
    "MPL-2.0": [
        "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a",
    ],
    "MPL-1.1": [
        "cbbde7eeab9b4d180dc00b34252f800e97fb1cddbab38ed8c0c73b956dc2cbf6",
    ],
    "CC0-1.0": [
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ],
    "CC-BY-SA-4.0": [
        "50a2b6974b5ae60c8ced20f4a8bbabc686064dc29aa45d6330ca3b75eb445a34",
    ],
}
#: Headings that may stand above a licence.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License"],
}
#: Lines that name the owner; the words after "copyright" tell them from a licence's own lines.
OWNER = r"(?m)^[^\p{L}\n]*(?:copyright\b(?!\s+(?:(?:holder|owner|notice|law|and|or|licen[cs]e|permission|interest|disclaimer|ownership|statement|treaty|doctrine|on|if|are)s?|the\s+(?:software|library))\b)|\(c\)\s*[0-9]|©|all rights reserved(?=[^\p{L}\n]*$))[^\n]*$"


def canonical(text: Column) -> Column:
    text = F.regexp_replace(F.lower(text), OWNER, " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for spelling, usual in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{spelling}\b", usual)
    return F.trim(text)


def known_digests(spark: SparkSession, known: dict[str, list[str]] = KNOWN) -> DataFrame:
    rows = [(name, f"{title}\n{text}") for name, texts in known.items() for text in texts for title in ("", *TITLES.get(name, []))]
    short = spark.createDataFrame(rows, "license string, text string").select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license")
    long = spark.createDataFrame([(digest, name) for name, digests in WHOLE.items() for digest in digests], "digest string, license string")
    return short.unionByName(long).dropDuplicates(["digest"])


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Per document: ``license`` if its whole text is one, and ``notices``, those on its lines.

    Null and empty texts have neither. ``known`` has ``digest`` and ``license``.
    Only lines that name a licence, permission or copying are hashed.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    whole = documents.select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("digest")).join(known, "digest", "left").select("doc_id", "license")
    lines = documents.select("doc_id", F.explode(F.expr(r"filter(split(text, '\n', -1), line -> line rlike '(?i)licen[cs]e|permission|redistribut|CC BY')")).alias("line"))
    notices = lines.select("doc_id", F.sha2(canonical(F.col("line")), 256).alias("digest")).join(known, "digest").groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("notices"))
    return whole.join(staged(notices, "notices"), "doc_id", "left").select("doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences of all documents."""
    return find_licences(table(spark, root, "documents"), staged(known_digests(spark), "known"))
