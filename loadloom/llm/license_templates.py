"""Text templates for license scanning, labelled with SPDX identifiers.

Each license has one template per common form: its standard notice and short references.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. Matching ignores case, punctuation and line breaks."""

    license: str
    text: str


# Grant clauses from the published license texts and standard notices.
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License"
    ),
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": (
        f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior "
        "written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "CC0 1.0 Universal Public Domain Dedication",
}
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at "
    "your option) any later version."
)

# Names and versions commonly used to refer to each license.
_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
}
_GNU = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for common open-source, Creative Commons and all-rights-reserved notices."""
    templates = [LicenseTemplate(*notice) for notice in _NOTICES.items()]
    templates += [
        LicenseTemplate(spdx, name) for spdx, names in _NAMES.items() for name in names
    ]
    for family, (name, versions) in _GNU.items():
        for version in versions:
            spdx = f"{family}-{float(version)}"
            notice = _GNU_NOTICE.format(name=name, version=version)
            templates.append(
                LicenseTemplate(f"{spdx}-only", f"{name}, version {version}")
            )
            templates.append(
                LicenseTemplate(
                    f"{spdx}-or-later", f"{name}, version {version} or later"
                )
            )
            templates.append(LicenseTemplate(f"{spdx}-or-later", notice))
    for terms, name in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            spdx = f"CC-{terms}-{version}"
            templates.append(
                LicenseTemplate(spdx, f"licensed under CC {terms} {version}")
            )
            templates.append(
                LicenseTemplate(spdx, f"Creative Commons {name} {version}")
            )
    spdx_ids = dict.fromkeys(template.license for template in templates)
    templates += [
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in spdx_ids
    ]
    return [
        *templates,
        LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
