"""Built-in licence texts and notices, keyed by SPDX identifier."""

from __future__ import annotations

import json
import re
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, explode, from_json, lit

# Subjects, verbs and articles that combine into the prefix of a one-line notice.
_SUBJECTS = (
    "",
    *(f"This {noun} is" for noun in ("code", "file", "project", "software", "work")),
)
_VERBS = ("distributed under", "licensed under", "published under", "released under")
_ARTICLES = ("", "a", "the", "the terms of the")

# Title templates, formatted with the licence name and its SPDX identifier.
_TITLES = ("{0}", "{0} ({1})", "The {0}", "The {0} ({1})")

# Matches the blank lines between numbered conditions, which many copies omit.
_ITEM_SEPARATOR_PATTERN = r"\n\n(?=[2-9]\. )"

# Creative Commons condition codes and their full names.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")

# Versioned licences as (identifier prefix, versions, common names).
_VERSIONED_LICENCES = (
    ("AGPL", ("3.0",), ("AGPL", "GNU Affero General Public License")),
    ("Apache", ("2.0",), ("Apache", "Apache License")),
    ("GPL", ("2.0", "3.0"), ("GPL", "GNU GPL", "GNU General Public License")),
    ("LGPL", ("2.1", "3.0"), ("LGPL", "GNU Lesser General Public License")),
    ("MPL", ("2.0",), ("MPL", "Mozilla Public License")),
)

# Common names of the remaining licences.
_LICENCE_NAMES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
    "ISC": ("ISC License",),
    "MIT": ("MIT", "MIT License"),
    "Zlib": ("zlib License",),
}

# Published texts of the short licences and the standard file headers.
MIT_TERMS = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_AUTHOR_CONDITION = """
3. The name of the author may not be used to endorse or promote products derived from this software
without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is
hereby granted"""

_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""

_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_ZLIB_TERMS = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

_APACHE_DISCLAIMER = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_FULL_TEXTS = (
    ("0BSD", _ISC_GRANT.format("and/or") + _ISC_DISCLAIMER),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", _APACHE_HEADER + _APACHE_DISCLAIMER),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_THIRD_CONDITION + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_AUTHOR_CONDITION + _BSD_DISCLAIMER),
    ("GPL-2.0-or-later", _GPL_HEADER.format(2)),
    ("GPL-3.0-or-later", _GPL_HEADER.format(3)),
    ("ISC", _ISC_GRANT.format("and") + _ISC_CONDITION + _ISC_DISCLAIMER),
    ("ISC", _ISC_GRANT.format("and/or") + _ISC_CONDITION + _ISC_DISCLAIMER),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", MIT_TERMS),
    ("MPL-2.0", _MPL_HEADER),
    ("Zlib", _ZLIB_TERMS),
)


def load_standard_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in (licence, text) catalogue of titled and untitled texts and notices."""
    aliases = _build_licence_aliases()
    texts = [(licence, f"SPDX-License-Identifier: {licence}") for licence in aliases]
    for licence, text in _FULL_TEXTS:
        titles = product(_TITLES, aliases.get(licence, ()))
        texts += [
            (licence, f"{fmt.format(name, licence)}\n{text}") for fmt, name in titles
        ]
        texts += [
            (licence, text),
            (licence, re.sub(_ITEM_SEPARATOR_PATTERN, "\n", text)),
        ]
    notice_prefixes = lit(
        [" ".join(words) for words in product(_SUBJECTS, _VERBS, _ARTICLES)]
    )
    notices = (
        _build_catalogue(
            spark, [(licence, name) for licence in aliases for name in aliases[licence]]
        )
        .withColumn("opening", explode(notice_prefixes))
        .select("licence", concat_ws(" ", "opening", "text"))
    )
    return _build_catalogue(spark, texts).union(notices)


def _build_catalogue(spark: SparkSession, entries: list[tuple[str, str]]) -> DataFrame:
    entries_array = from_json(lit(json.dumps(entries)), "array<array<string>>")
    entries_df = spark.range(1, numPartitions=1).select(
        explode(entries_array).alias("entry")
    )
    return entries_df.selectExpr("entry[0] AS licence", "entry[1] AS text")


def _build_licence_aliases() -> dict[str, tuple[str, ...]]:
    aliases = dict(_LICENCE_NAMES)
    for id_prefix, versions, titles in _VERSIONED_LICENCES:
        for version in versions:
            version_variants = dict.fromkeys([version, version.removesuffix(".0")])
            alias_parts = product(titles, ("", "v", "version"), version_variants)
            aliases[f"{id_prefix}-{version}"] = tuple(map(" ".join, alias_parts))
    for code in _CREATIVE_COMMONS:
        title = "Creative Commons " + "-".join(
            _CC_CONDITIONS[part] for part in code.split("-")
        )
        aliases[f"CC-{code}-4.0"] = (
            f"CC {code} 4.0",
            f"{title} 4.0 International License",
        )
    return aliases
