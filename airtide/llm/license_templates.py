"""Notice templates used to train the licence classifier and confirm its findings."""

# The family for notices that grant no rights. Many licence texts also start with such a line.
PROPRIETARY = "proprietary"

# Phrases that precede the licence name in a short notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Available under",
    "Published under",
    "Distributed under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This software is released under",
    "Use of this source code is governed by",
)

# Common licence names by family.
LICENSE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "the AGPLv3"),
    "Apache": (
        "the Apache License",
        "the Apache 2.0 License",
        "the Apache Software License",
    ),
    "BSD": ("the BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": ("CC BY-ND", "a Creative Commons Attribution-NoDerivatives"),
    "CC-BY-SA": ("CC BY-SA", "a Creative Commons Attribution-ShareAlike"),
    "GPL": ("the GNU General Public License", "the GNU GPL", "the GPLv2", "the GPLv3"),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "the LGPLv3",
    ),
    "MIT": ("the MIT License", "the MIT Licence", "the Expat License"),
    "MPL": ("the Mozilla Public License", "the MPL"),
    "public-domain": ("CC0", "the Unlicense"),
}

# SPDX identifiers by family, and the tags that precede them.
IDENTIFIER_PREFIXES = ("SPDX-License-Identifier:", "License:")
IDENTIFIERS = {
    "AGPL": ("AGPL-3.0",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Distinctive sentences from the licence texts and their standard headers.
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    "General Public License as published by the Free Software Foundation"
)
SENTENCES = {
    "AGPL": (_GNU_HEADER.format("Affero "),),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License",
        "licenses this file to you under the Apache License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "GPL": (_GNU_HEADER.format(""),),
    "LGPL": (
        _GNU_HEADER.format("Lesser "),
        _GNU_HEADER.format("Library "),
        "This version of the GNU Lesser General Public License incorporates the terms and"
        " conditions of version 3 of the GNU General Public License",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the"
        " License); you may not use this file except in compliance with the License",
    ),
    PROPRIETARY: (
        "All rights reserved",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced without permission",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "CC0 1.0 Universal",
    ),
}

# Suffixes that can follow a licence name without changing its family.
VERSION_SUFFIXES = (
    "",
    "",
    "4.0",
    "3.0",
    "version 2",
    "version 3",
    "Version 2.0",
    "or any later version",
)

# Hard negatives, labelled "unknown": unlisted licences, and licence-like text that grants nothing.
OTHER_LICENSE_NAMES = (
    "the Eclipse Public License",
    "the European Union Public Licence",
    "the GNU Free Documentation License",
    "the Boost Software License",
    "the Artistic License",
    "the Open Database License",
    "a separate agreement",
    "the same terms",
)
NON_NOTICE_SENTENCES = (
    "You need a valid driving license to rent a car",
    "The general public has the right to see all records",
    "They studied at MIT and now work on Apache Spark",
    "All seats are reserved for members",
    "The new version of the software was released under pressure",
    "The commons were a creative place to work",
    "Permission was granted to copy the notice",
    "This domain is free of charge",
)


def templates() -> dict[str, list[str]]:
    """Return all notice templates, keyed by licence family."""
    return {
        family: [
            *(
                f"{prefix} {name}"
                for prefix in NOTICE_PREFIXES
                for name in LICENSE_NAMES.get(family, ())
            ),
            *(
                f"{tag} {spdx_id}"
                for tag in IDENTIFIER_PREFIXES
                for spdx_id in IDENTIFIERS.get(family, ())
            ),
            *SENTENCES.get(family, ()),
        ]
        for family in sorted({*LICENSE_NAMES, *SENTENCES})
    }


def build_hard_negatives() -> list[str]:
    """Return texts that resemble a notice but belong to no listed family."""
    return [
        *(
            f"{prefix} {name}"
            for prefix in NOTICE_PREFIXES
            for name in OTHER_LICENSE_NAMES
        ),
        *NON_NOTICE_SENTENCES,
    ]
