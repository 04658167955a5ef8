"""Wordings by which texts and source files name their license, by SPDX identifier."""

from __future__ import annotations

#: Standard headers, opening or telling sentences of license texts, and common phrases.
WORDINGS = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "LGPL-2.1": (),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "Released under the BSD License.",
    ),
    # Its conditions end with the second one, and the disclaimer follows.
    "BSD-2-Clause": (
        "in the documentation and/or other materials provided with the distribution. "
        "This software is provided by the copyright holders and contributors as is",
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    # Unlike in the one above, the disclaimer follows the permission at once.
    "0BSD": ("software for any purpose with or without fee is hereby granted. The software is provided as is",),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
}
#: Names in the header that the GNU licenses ask for in every file.
GNU_HEADERS = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
    "the Free Software Foundation, either version {} of the License"
)
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def all_notices() -> dict[str, tuple[str, ...]]:
    """Every wording by license, with the headers, names, addresses and identifier
    tags that follow a pattern."""
    notices = {license_id: list(wordings) for license_id, wordings in WORDINGS.items()}
    for license_id, names in GNU_HEADERS.items():
        notices[license_id].append(GNU_HEADER.format(*names))
    for code, name in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            notices[f"CC-{code}-{version}"] = [
                f"Licensed under CC {code} {version}.",
                f"licensed under a Creative Commons {name} {version}",
                f"creativecommons.org/licenses/{code.lower()}/{version}",
            ]
    return {
        license_id: (*wordings, f"SPDX-License-Identifier: {license_id}") for license_id, wordings in notices.items()
    }
