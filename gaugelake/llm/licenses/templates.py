"""Notice templates for common public licences."""

# Format strings for sentences that declare a licence by name.
NOTICE_FORMATS = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "Text is available under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Creative Commons licence titles, keyed by code.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Common licence names, keyed by family.
LICENSE_NAMES = {
    "AGPL": ["GNU Affero General Public License, version 3", "GNU AGPL", "AGPL-3.0"],
    "Apache": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0"],
    "BSD": [
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "BSD-3-Clause",
    ],
    "EPL": ["Eclipse Public License 2.0", "EPL-2.0"],
    "GFDL": ["GNU Free Documentation License, Version 1.3", "GFDL-1.3"],
    "GPL": [
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0",
        "GPL-3.0",
    ],
    "ISC": ["ISC License", "ISC"],
    "LGPL": [
        "GNU Lesser General Public License, version 3",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "MIT": ["MIT License", "MIT"],
    "MPL": ["Mozilla Public License, v. 2.0", "MPL-2.0"],
    "public-domain": [
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0-1.0",
        "Unlicense",
    ],
    **{
        f"CC-{code}": [
            f"CC {code} 3.0",
            f"CC {code} 4.0",
            f"Creative Commons {title} License",
            f"Creative Commons {title} 4.0 International License",
        ]
        for code, title in _CREATIVE_COMMONS_VARIANTS.items()
    },
}

# Excerpts from standard notices and licence texts.
NOTICES = {
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}

TEMPLATES = {
    family: [
        *NOTICES.get(family, ()),
        *(
            fmt.format(name)
            for name in LICENSE_NAMES.get(family, ())
            for fmt in NOTICE_FORMATS
        ),
    ]
    for family in sorted({*LICENSE_NAMES, *NOTICES})
}

# Sentences that share vocabulary with notices but do not declare a licence.
HARD_NEGATIVES = (
    "She studied at MIT and holds a license to practise medicine.",
    "The Apache live in the south-west of the United States.",
    "The Apache web server was released in a new version.",
    "The park is open to the general public free of charge.",
    "All seats are reserved, and all citizens have equal rights.",
    "The prisoner was released under the terms of an amnesty.",
    "The bar is licensed under the local act to sell wine.",
    "Creative work by the commons committee is distributed to the public.",
)
