"""Wordings by which documents state their licence.

Passages are quoted as the licences' publishers word them: the notice that they ask authors to add, and the words with which the
full text begins. Short notices ("Released under the MIT License") are put together from how notices begin and what licences are called.
"""

from __future__ import annotations

PASSAGES = {
    "Apache-2.0": ["Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                   "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
                   "AND DISTRIBUTION"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction"],
    "BSL-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license"],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for "
             "any damages arising from the use of this software."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met"],
    "GPL": ["under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software"],
    "CC0-1.0": ["The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
                "(defined below) upon the creator and subsequent owner(s)"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}

NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License Version 2.0", "Apache License v2.0", "Apache 2.0", "Apache 2 License"],
    "MIT": ["MIT License", "MIT X11 License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License"],
    "BSD": ["BSD License", "BSD style License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License v. 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License Version 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License Version 2.0", "Eclipse Public License v. 2.0",
                "Eclipse Public License v2.0"],
    "OFL-1.1": ["SIL Open Font License"],
    "CC0-1.0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "Unlicense": ["Unlicense"],
}

GNU = {"GPL": ("General Public License", ("2", "3")), "LGPL": ("Lesser General Public License", ("2.1", "3")),
       "AGPL": ("Affero General Public License", ("3",))}

CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

OPENINGS = ["licensed under", "released under", "distributed under", "available under", "published under", "provided under",
            "under the terms of"]


def licence_names() -> dict[str, list[str]]:
    """What notices call each licence, its short identifier included."""
    names = {licence: [licence, *known] for licence, known in NAMES.items()}
    for short, (full, versions) in GNU.items():
        names[short] = [short, f"GNU {short}", f"GNU {full}"]
        for version in versions:
            names[version_id(short, version)] = [
                f"{name}{link}{version}" for name in names[short] for link in (" version ", " v", "v", " ")]
    for short, full in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            names[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"Creative Commons {short} {version}",
                                              f"Creative Commons {full} {version}"]
    return names


def version_id(short: str, version: str) -> str:
    return f"{short}-{version}" if "." in version else f"{short}-{version}.0"


def usual_notices() -> dict[str, list[str]]:
    """All passages and short notices by licence."""
    notices = {licence: list(texts) for licence, texts in PASSAGES.items()}
    for short, (full, versions) in GNU.items():
        for version in versions:
            notices[version_id(short, version)].append(
                f"under the terms of the GNU {full} as published by the Free Software Foundation, either version {version} of the License")
    for licence, names in licence_names().items():
        spelled = dict.fromkeys(x for name in names for x in (name, name.replace("License", "Licence")))
        notices.setdefault(licence, []).extend(
            [f"{opening} {article}{name}" for opening in OPENINGS for article in ("", "the ", "a ") for name in spelled]
            + [f"SPDX-License-Identifier: {licence}"])
    return notices
