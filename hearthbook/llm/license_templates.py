"""Default templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """The reference text of a license notice and the keywords required for a match."""

    license: str
    category: str
    wording: str
    key_words: str = ""


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# Ordered from least to most restrictive.
CATEGORIES = (PERMISSIVE, COPYLEFT, RESTRICTED)

# (SPDX identifier, category, name used in notices, required keywords)
_LICENSE_NAMES = [
    ("MIT", PERMISSIVE, "the MIT License", "MIT"),
    ("ISC", PERMISSIVE, "the ISC License", "ISC"),
    ("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0", "Apache 2"),
    ("CC0-1.0", PERMISSIVE, "CC0 1.0", "CC0"),
    ("MPL-2.0", COPYLEFT, "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("GPL-2.0", COPYLEFT, "the GNU General Public License, version 2", "General 2"),
    ("GPL-3.0", COPYLEFT, "the GNU General Public License, version 3", "General 3"),
    (
        "LGPL-2.1",
        COPYLEFT,
        "the GNU Lesser General Public License, version 2.1",
        "Lesser 2",
    ),
    (
        "LGPL-3.0",
        COPYLEFT,
        "the GNU Lesser General Public License, version 3",
        "Lesser 3",
    ),
    (
        "AGPL-3.0",
        COPYLEFT,
        "the GNU Affero General Public License, version 3",
        "Affero 3",
    ),
    ("LicenseRef-GPL", COPYLEFT, "the GNU General Public License", "General Public"),
]

# Creative Commons variants: (abbreviation, category, full name)
_CREATIVE_COMMONS = [
    ("BY", PERMISSIVE, "Attribution"),
    ("BY-SA", COPYLEFT, "Attribution-ShareAlike"),
    ("BY-ND", RESTRICTED, "Attribution-NoDerivatives"),
    ("BY-NC", RESTRICTED, "Attribution-NonCommercial"),
    ("BY-NC-SA", RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", RESTRICTED, "Attribution-NonCommercial-NoDerivatives"),
]

# Verbatim grant clauses of licenses that are usually quoted rather than referenced by name.
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} General Public License as published by the Free Software Foundation, either version {}
    of the License, or (at your option) any later version."""
_GNU_VARIANTS = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]

STANDARD_TEMPLATES = (
    *[
        Template(spdx_id, category, f"under {name}", keywords)
        for spdx_id, category, name, keywords in _LICENSE_NAMES
    ],
    *[
        Template(
            f"CC-{abbreviation}-{version}",
            category,
            f"{name} {version}",
            f"{name} {version}",
        )
        for version in ("2.0", "3.0", "4.0")
        for abbreviation, category, full_name in _CREATIVE_COMMONS
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
    ],
    *[
        Template(
            spdx_id,
            COPYLEFT,
            _GNU_HEADER.format(variant, version),
            f"{variant} {version}",
        )
        for spdx_id, variant, version in _GNU_VARIANTS
    ],
    Template("MIT", PERMISSIVE, _MIT_GRANT),
    Template("ISC", PERMISSIVE, _ISC_GRANT),
    Template("BSD-2-Clause", PERMISSIVE, _BSD_GRANT),
    Template("BSD-3-Clause", PERMISSIVE, _BSD_GRANT + _BSD_THIRD_CLAUSE, "endorse"),
    Template(
        "LicenseRef-Public-Domain",
        PERMISSIVE,
        "released into the public domain",
        "domain",
    ),
    Template("LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved"),
)
