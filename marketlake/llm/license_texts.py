"""Text templates for common licenses, keyed by SPDX identifier.

Square brackets mark required phrases: the names and versions that distinguish similar licenses and must match exactly.
"""

_WARRANTY_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. {_WARRANTY_DISCLAIMER}"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

BSD_3_CLAUSE = f"""{BSD_2_CLAUSE} 3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""

APACHE_NOTICE = """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

APACHE_HEADER = """[Apache License Version 2.0], January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR
USE, REPRODUCTION, AND DISTRIBUTION"""

MPL_1_NOTICE = """The contents of this file are subject to the [Mozilla Public License Version 1.1] (the "License"); you
may not use this file except in compliance with the License."""

MPL_2_NOTICE = """This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Each GNU license has three templates: a short reference, the standard notice, and the header of the full text.
_GNU_NOTICE_TEMPLATES = (
    "under the [GNU {name} License], [version {version}]",
    """is free software: you can redistribute it and/or modify it under the terms of the [GNU {name} License] as
    published by the Free Software Foundation, either [version {version}] of the License, or (at your option) any later
    version.""",
    """[GNU {name} License Version {version}, {date}] Copyright (C) Free Software Foundation, Inc. Everyone is permitted
    to copy and distribute verbatim copies of this license document, but changing it is not allowed.""",
)

_GNU_LICENSES = {
    "GPL-1.0": ("General Public", "1", "February 1989"),
    "GPL-2.0": ("General Public", "2", "June 1991"),
    "GPL-3.0": ("General Public", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public", "3", "19 November 2007"),
    "GFDL-1.2": ("Free Documentation", "1.2", "November 2002"),
    "GFDL-1.3": ("Free Documentation", "1.3", "3 November 2008"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = {
    "MIT": ("under the [MIT License]", MIT),
    "ISC": ("under the [ISC License]", ISC),
    "BSD-2-Clause": ("[BSD 2-Clause] License", BSD_2_CLAUSE),
    "BSD-3-Clause": ("[BSD 3-Clause] License", BSD_3_CLAUSE),
    "Apache-1.0": ("under the [Apache License], Version [1.0]",),
    "Apache-1.1": ("under the [Apache License], Version [1.1]",),
    "Apache-2.0": (
        "under the [Apache License], Version [2.0]",
        APACHE_NOTICE,
        APACHE_HEADER,
    ),
    "MPL-1.1": ("[Mozilla Public License], v. [1.1]", MPL_1_NOTICE),
    "MPL-2.0": ("[Mozilla Public License], v. [2.0]", MPL_2_NOTICE),
    **{
        spdx_id: tuple(
            template.format(name=name, version=version, date=date)
            for template in _GNU_NOTICE_TEMPLATES
        )
        for spdx_id, (name, version, date) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-{version}": (
            f"[CC {terms} {version}]",
            f"[Creative Commons {name} {version}] License",
        )
        for terms, name in _CREATIVE_COMMONS.items()
        for version in ("2.0", "3.0", "4.0")
    },
    "CC0-1.0": ("[CC0 1.0]",),
    "Unlicense": (
        "This is [free and unencumbered software] released into the public domain.",
    ),
    "LicenseRef-All-Rights-Reserved": ("[All rights reserved].",),
}
