"""Notices and full texts of public licences, each variant and version on its own.

Neighbouring versions differ in a word or two, so a text is told apart by the template
that fits best, and a version without a template would be taken for another one.
"""

from __future__ import annotations

from importlib.resources import files

#: Texts that public licences ask to be put beside licensed work, by licence.
NOTICES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("GFDL-1.2", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.2 or any later version published by the Free Software Foundation"),
    ("GFDL-1.3", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3 or any later version published by the Free Software Foundation"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]

#: What licences are called where a text only names them.
NAMES: dict[str, list[str]] = {
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "Artistic-1.0": ["Artistic License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "EUPL-1.1": ["European Union Public Licence 1.1"],
    "EUPL-1.2": ["European Union Public Licence 1.2"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, v. 1.1", "Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0"],
    "Unlicense": ["Unlicense License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}


def _gnu() -> list[tuple[str, str]]:
    """Names and file headers of the GNU licences; without a version, the name alone."""
    found = []
    for short, kind, versions in (("GPL", "", "1 2 3"), ("LGPL", "Lesser ", "2.1 3"), ("LGPL", "Library ", "2"), ("AGPL", "Affero ", "3")):
        name = f"GNU {kind}General Public License"
        found += [(short, f"under the {name}"), (short, f"terms of the {name}")]
        for version in versions.split():
            license = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            for called in (f"{name}, version {version}", f"{name} v{version}", f"{name} {license[len(short) + 1:]}", f"{short} version {version}", f"{short} v{version}", f"{short}v{version} license", license):
                found += [(license, f"under the {called}"), (license, f"terms of the {called}")]
            found.append((license, f"This work is licensed under the {name}, version {version}"))
            for program in ("program", "library"):
                found.append((license, (
                    f"This {program} is free software; you can redistribute it and/or modify it under the terms of the {name} as published by "
                    f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
                )))
    return found


def _creative_commons() -> list[tuple[str, str]]:
    parts = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    found = []
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(parts[part] for part in kind.split("-"))
        for version, scope in (("1.0", ""), ("2.0", ""), ("2.5", ""), ("3.0", " Unported"), ("4.0", " International")):
            license = f"CC-{kind}-{version}"
            found += [
                (license, f"Licensed under CC {kind} {version}"),
                (license, f"under a Creative Commons {name} {version}{scope} License"),
                (license, f"This work is licensed under a Creative Commons {name} {version}{scope} License"),
            ]
    return found


def _named() -> list[tuple[str, str]]:
    return [(license, f"{lead} {name}") for license, names in NAMES.items() for name in names for lead in ("under", "under the", "terms of the")]


def _tags(licenses: set[str]) -> list[tuple[str, str]]:
    return [(license, f"SPDX-License-Identifier: {license}") for license in sorted(licenses)]


def _full_texts() -> list[tuple[str, str]]:
    folder = files("lakeloom.llm") / "license_texts"
    return [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in sorted(folder.iterdir(), key=lambda file: file.name)]


_SHORT = [*NOTICES, *_gnu(), *_creative_commons(), *_named()]
TEMPLATES: list[tuple[str, str]] = [*_SHORT, *_tags({license for license, _ in _SHORT}), *_full_texts()]
