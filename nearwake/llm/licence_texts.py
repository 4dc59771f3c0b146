"""Default licence templates: standard notices, short licence texts, and preambles of long ones.

Square brackets mark the licence name, and angle brackets mark its version.
"""

# Licence names as they appear in one-line notices, keyed by SPDX identifier.
_LICENCE_NAMES = {
    "AGPL-3.0": "the [GNU Affero General Public] License, version <3>",
    "Apache-2.0": "the [Apache] License, Version <2.0>",
    "BSD-2-Clause": "the [BSD 2-Clause] License",
    "BSD-3-Clause": "the [BSD 3-Clause] License",
    "BSL-1.0": "the [Boost] Software License, Version <1.0>",
    "CC-BY-4.0": "[CC BY] <4.0>",
    "CC-BY-NC-4.0": "[CC BY-NC] <4.0>",
    "CC-BY-NC-ND-4.0": "[CC BY-NC-ND] <4.0>",
    "CC-BY-NC-SA-4.0": "[CC BY-NC-SA] <4.0>",
    "CC-BY-ND-4.0": "[CC BY-ND] <4.0>",
    "CC-BY-SA-4.0": "[CC BY-SA] <4.0>",
    "CC0-1.0": "[CC0] <1.0>",
    "EPL-2.0": "the [Eclipse] Public License <2.0>",
    "GPL-2.0": "the [GNU General Public] License, version <2>",
    "GPL-3.0": "the [GNU General Public] License, version <3>",
    "ISC": "the [ISC] License",
    "LGPL-2.1": "the [GNU Lesser General Public] License, version <2.1>",
    "LGPL-3.0": "the [GNU Lesser General Public] License, version <3>",
    "MIT": "the [MIT] License",
    "MPL-2.0": "the [Mozilla] Public License <2.0>",
}
_VERBS = ("Licensed", "Released", "Distributed", "Available")

# Unabbreviated names of the Creative Commons licences.
_CREATIVE_COMMONS_NAMES = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_NOTICE = "Creative [Commons {}] <4.0> International License"

# The (name, version, date) of each GNU licence, used to format the shared header and title.
_GNU_LICENCES = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
    "GPL-1.0": ("General", "1", "February 1989"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the [GNU {} Public] License as published by the Free Software Foundation, either version
<{}> of the License, or (at your option) any later version."""
_GNU_TITLE = "[GNU {} Public] License Version <{}>, {}"

# Titles and opening text of other long licences.
_PREAMBLES = {
    "Apache-2.0": """[Apache] License Version <2.0>, January 2004 http://www.apache.org/licenses/
        Terms and conditions for use, reproduction, and distribution""",
    "Artistic-1.0": """The "[Artistic] License" Preamble The intent of this document is to state the
        conditions under which a Package may be copied""",
    "CC0-1.0": """Creative Commons Legal Code [CC0] <1.0> Universal Creative Commons Corporation is
        not a law firm and does not provide legal services.""",
    "GFDL-1.2": "[GNU Free Documentation] License Version <1.2>, November 2002",
    "GFDL-1.3": "[GNU Free Documentation] License Version <1.3>, 3 November 2008",
    "MPL-1.1": "[Mozilla] Public License Version <1.1> 1. Definitions.",
    "MPL-2.0": "[Mozilla] Public License Version <2.0> 1. Definitions",
}

_APACHE_HEADER = """Licensed under the [Apache] License, Version <2.0> (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the [Mozilla] Public
License, v. <2.0>. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to [endorse or promote] products derived from this software without specific prior
written permission."""

_BSD_ADVERTISING_CLAUSE = """3. All [advertising materials] mentioning features or use of this
software must display the following acknowledgement: This product includes software developed by"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, [provided that] the above copyright notice and this permission notice
appear in all copies."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

TEMPLATES = (
    *(
        (licence, f"{verb} under {name}")
        for licence, name in _LICENCE_NAMES.items()
        for verb in _VERBS
    ),
    *(
        (licence, _CREATIVE_COMMONS_NOTICE.format(terms))
        for licence, terms in _CREATIVE_COMMONS_NAMES.items()
    ),
    *(
        (licence, _GNU_HEADER.format(*format_args))
        for licence, format_args in _GNU_LICENCES.items()
    ),
    *(
        (licence, _GNU_TITLE.format(*format_args))
        for licence, format_args in _GNU_LICENCES.items()
    ),
    *_PREAMBLES.items(),
    ("Apache-2.0", _APACHE_HEADER),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    (
        "BSD-4-Clause",
        f"{_BSD} {_BSD_ADVERTISING_CLAUSE} {_BSD_THIRD_CLAUSE.replace('3', '4')}",
    ),
    ("ISC", _ISC),
    ("MIT", _MIT),
    ("MPL-2.0", _MOZILLA_HEADER),
    ("Unlicense", _UNLICENSE),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
