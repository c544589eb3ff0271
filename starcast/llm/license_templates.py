"""Names and notice templates that identify licence families."""

from itertools import product

# Creative Commons restriction codes and their spelled-out variants.
RESTRICTIONS = {
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": [
        "NoDerivatives",
        "NoDerivs",
        "No Derivatives",
        "No Derivs",
        "No Derivative Works",
    ],
    "SA": ["ShareAlike", "Share Alike"],
}
_CREATIVE_COMMONS_VARIANTS = [["NC"], ["NC", "ND"], ["NC", "SA"], ["ND"], ["SA"]]
_CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

# Ambiguous short names, and the templates in which they refer to a licence.
SHORT_NAMES = {
    "AGPL": "AGPL",
    "Apache": "Apache-2.0",
    "BSD": "BSD",
    "CC-BY": "CC BY",
    "GPL": "GPL",
    "ISC": "ISC",
    "LGPL": "LGPL",
    "MIT": "MIT",
    "public-domain": "CC0",
}
_NAME_TEMPLATES = [
    "{} License",
    "{} Licence",
    "License: {}",
    "Licence: {}",
    "SPDX-License-Identifier: {}",
    *[
        f"{verb} under {article}{{}}"
        for verb in ("available", "licensed", "released")
        for article in ("", "the ")
    ],
]

# Names and identifiers for each family that are unambiguous without surrounding context.
_FULL_NAMES = {
    "AGPL": [
        "GNU Affero General Public License",
        "Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "Apache": ["Apache License", "Apache Software License"],
    "BSD": ["BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
    "CC-BY": [
        "Creative Commons Attribution",
        *[f"CC BY {version}" for version in _CREATIVE_COMMONS_VERSIONS],
    ],
    **{
        "-".join(["CC-BY", *codes]): [
            "-".join(["CC BY", *codes]),
            *[
                "-".join(["Creative Commons Attribution", *words])
                for words in product(*map(RESTRICTIONS.get, codes))
            ],
        ]
        for codes in _CREATIVE_COMMONS_VARIANTS
    },
    "EPL": ["Eclipse Public License", "EPL-1.0", "EPL-2.0"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "ISC": [],
    "LGPL": [
        *["GNU Lesser General Public License", "Lesser General Public License"],
        *["GNU Library General Public License", "Library General Public License"],
        *["GNU LGPL", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "LGPLv2", "LGPLv3"],
    ],
    "MIT": [],
    "MPL": ["Mozilla Public License", "MPL-1.1", "MPL-2.0"],
    "proprietary": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    "public-domain": [
        "CC0 1.0",
        "the Unlicense",
        "released into the public domain",
        "dedicated to the public domain",
    ],
}
LICENSE_NAMES = {
    family: names
    + [
        template.format(SHORT_NAMES[family])
        for template in _NAME_TEMPLATES
        if family in SHORT_NAMES
    ]
    for family, names in _FULL_NAMES.items()
}

# Excerpts from each family's standard notice that uniquely identify the family without naming it.
NOTICES = {
    "Apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification",
        "Redistributions of source code must retain the above copyright notice",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this",
        "to deal in the Software without restriction",
    ],
    "MPL": ["If a copy of the MPL was not distributed with this file"],
    "public-domain": ["This is free and unencumbered software"],
}

# Phrases shared by several families, which therefore do not identify any of them.
BOILERPLATE = [
    "unless required by applicable law or agreed to in writing",
    'Software distributed under the License is distributed on an "AS IS" basis',
    "without warranty of any kind, either express or implied",
    "provided that the above copyright notice is included in all copies",
]

# Generic phrases that commonly precede or follow a licence name.
OPENINGS = [
    "",
    "Licensed under",
    "Licensed under the",
    "This work is licensed under the",
    "This work is licensed under a",
    "Released under the",
    "Distributed under the terms of the",
    "Text is available under the",
    "Use of this source code is governed by a",
    "This Source Code Form is subject to the terms of the",
    "This program is free software: you can redistribute it and/or modify it under the terms of the",
    "SPDX-License-Identifier:",
    "License:",
    "Copyright (c) the authors.",
]
CLOSINGS = [
    "",
    "License.",
    "Version 2.0.",
    "version 3.",
    "3.0",
    "4.0",
    "4.0 International License.",
    "or (at your option) any later version.",
    "that can be found in the LICENSE file.",
    "you may not use this file except in compliance with the License.",
]
