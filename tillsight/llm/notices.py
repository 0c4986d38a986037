"""Wordings by which texts and source files state their licence."""

from __future__ import annotations

# Names that follow "under the", "terms of the" and the like, by SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License", "0BSD License"],
    "AFL-3.0": ["Academic Free License version 3.0", "Academic Free License v3.0"],
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3",
                 "GNU AGPLv3", "AGPLv3", "AGPL-3.0"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                   "Apache Software License, Version 2.0", "Apache-2.0 License"],
    "Apache": ["Apache License", "Apache Software License"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "Artistic": ["Artistic License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSD": ["BSD License", "BSD-style License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"],
    "CDDL-1.0": ["Common Development and Distribution License", "CDDL"],
    "ECL-2.0": ["Educational Community License, Version 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License, version 2.0"],
    "EPL": ["Eclipse Public License"],
    "EUPL-1.2": ["European Union Public Licence v1.2", "European Union Public Licence", "EUPL"],
    "GFDL": ["GNU Free Documentation License", "GFDL"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU General Public License v2.0", "GNU GPL version 2", "GNU GPL v2", "GNU GPLv2",
                "GPL version 2", "GPL v2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU General Public License v3.0", "GNU GPL version 3", "GNU GPL v3", "GNU GPLv3",
                "GPL version 3", "GPL v3", "GPLv3", "GPL-3.0"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL version 2.1",
                 "GNU LGPL v2.1", "LGPL version 2.1", "LGPL v2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0", "GNU LGPL version 3",
                 "GNU LGPL v3", "LGPL version 3", "LGPL v3", "LGPLv3", "LGPL-3.0"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
    "MIT": ["MIT License", "MIT Licence", "MIT/X11 License", "X11 License", "Expat License", "MIT-style License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "MPL": ["Mozilla Public License"],
    "MS-PL": ["Microsoft Public License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "SIL Open Font License"],
    "ODbL-1.0": ["Open Database License", "Open Data Commons Open Database License"],
    "OGL-UK-3.0": ["Open Government Licence v3.0", "Open Government Licence"],
    "PSF-2.0": ["Python Software Foundation License", "PSF License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["Do What The Fuck You Want To Public License", "WTFPL"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
STATEMENTS = ["under the {}", "terms of the {}", "subject to the {}", "governed by the {}", "covered by the {}", "copy of the {}"]

# Creative Commons licences: the letters in their short names, and the words of their long ones.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]
CREATIVE_COMMONS_STATEMENTS = ["CC {letters} {version}", "CC-{letters}-{version}", "Creative Commons {words} {version}",
                               "creativecommons.org/licenses/{lower}/{version}"]

# Sentences and whole texts of common licences.
LICENSE_TEXTS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files '
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
        "so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
        "the documentation and/or other materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
        "sell, or distribute this software",
    ],
    "CC0-1.0": [
        "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "creativecommons.org/publicdomain/zero/1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ],
    "Public-domain": ["released into the public domain", "dedicated to the public domain", "placed in the public domain",
                      "This work is in the public domain"],
    "WTFPL": ["You just DO WHAT THE FUCK YOU WANT TO."],
    "All-rights-reserved": ["All rights reserved"],
}


def license_notices() -> dict[str, list[str]]:
    """Every known licence's wordings: its names in the usual statements, its SPDX line, and sentences of its text."""
    out = {name: list(texts) for name, texts in LICENSE_TEXTS.items()}
    for name, titles in LICENSE_NAMES.items():
        own = out.setdefault(name, [])
        own += [statement.format(title) for title in titles for statement in STATEMENTS]
        own.append(f"SPDX-License-Identifier: {name}")
    for letters, words in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            own = out.setdefault(f"CC-{letters}-{version}", [])
            own += [s.format(letters=letters, lower=letters.lower(), words=words, version=version) for s in CREATIVE_COMMONS_STATEMENTS]
            own.append(f"Creative Commons {words} {version} International License")
    return out
