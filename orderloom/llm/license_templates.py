"""Text templates for detecting common licenses, labelled by SPDX identifier."""

from __future__ import annotations

# Common names for each license. Every name is combined with every notice format below to build a template.
_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License version 3",),
    "Apache-2.0": ("Apache License Version 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "GPL-2.0": ("GNU General Public License version 2",),
    "GPL-3.0": ("GNU General Public License version 3",),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License version 3",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
}
_NOTICE_FORMATS = ("{}", "Licensed under the {}")

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License"
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution. {} This software is provided by the copyright holders and contributors as is"
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

# Opening excerpts from published license texts and their standard file headers.
_LICENSE_EXCERPTS = (
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", 3)),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
    ),
    ("BSD-2-Clause", _BSD_TERMS.format("")),
    ("BSD-3-Clause", _BSD_TERMS.format(_BSD_THIRD_CLAUSE)),
    ("GPL-2.0", _GNU_HEADER.format("General", 2)),
    ("GPL-3.0", _GNU_HEADER.format("General", 3)),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General", 2.1)),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", 3)),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# "All rights reserved" also precedes many license grants, so it only applies when no other license matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES = (
    *(
        (license_id, notice.format(name))
        for license_id in _NAMES
        for name in _NAMES[license_id]
        for notice in _NOTICE_FORMATS
    ),
    *((license_id, f"SPDX-License-Identifier: {license_id}") for license_id in _NAMES),
    *_LICENSE_EXCERPTS,
    (ALL_RIGHTS_RESERVED, "All rights reserved"),
)
