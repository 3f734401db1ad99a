"""Wordings that put a text under a license, by SPDX identifier: short statements and the notices of the license texts.

Families of licenses that differ in a name, a version or a restriction are built from one sentence each.
"""

from __future__ import annotations

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    ' associated documentation files (the "Software"), to deal in the Software without restriction'
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met:"
)
_BSD_CONDITIONS = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
    " following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_THIRD = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = ' This software is provided by the copyright holders and contributors "as is"'

_SINGLE = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", _MIT_GRANT],
    "ISC": ["Licensed under the ISC License.", _ISC_GRANT],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        _BSD_OPENING + _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        _BSD_OPENING + _BSD_CONDITIONS + _BSD_THIRD + _BSD_DISCLAIMER,
        _BSD_OPENING,
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": [
        "Released under the Unlicense license.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "Creative Commons Zero 1.0 Universal license",
        "CC0 1.0 Universal Public Domain Dedication",
    ],
}
#: Name within "GNU ... Public License", its SPDX prefix, and the versions.
_GNU = [
    ("General", "GPL", ("2", "3")),
    ("Lesser General", "LGPL", ("2.1", "3")),
    ("Affero General", "AGPL", ("3",)),
]
_RESTRICTIONS = ["", "NC", "ND", "SA", "NC-ND", "NC-SA"]
_RESTRICTION_NAMES = {"NC": "-NonCommercial", "ND": "-NoDerivatives", "SA": "-ShareAlike"}


def _gnu(name: str, version: str) -> dict[str, list[str]]:
    license = f"GNU {name} Public License"
    return {
        "only": [
            f"Licensed under the {license}, version {version}.",
            f"This work is licensed under the {license}, version {version}.",
            "This program is free software; you can redistribute it and/or modify it under the terms of the"
            f" {license} as published by the Free Software Foundation, version {version} of the License.",
        ],
        "or-later": [
            f"Licensed under the {license}, version {version} or later.",
            f"Licensed under the {license}, version {version} or any later version.",
            f"This work is licensed under the {license}, version {version} or later.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the"
            f" {license} as published by the Free Software Foundation, either version {version} of the License,"
            " or (at your option) any later version.",
        ],
    }


def _all_wordings() -> dict[str, tuple[str, ...]]:
    found = dict(_SINGLE)
    for name, prefix, versions in _GNU:
        for version in versions:
            full = version if "." in version else f"{version}.0"
            found |= {f"{prefix}-{full}-{kind}": texts for kind, texts in _gnu(name, version).items()}
    for version in ("3.0", "4.0"):
        for kind in _RESTRICTIONS:
            short = f"BY-{kind}" if kind else "BY"
            long = "Attribution" + "".join(_RESTRICTION_NAMES[part] for part in kind.split("-") if part)
            found[f"CC-{short}-{version}"] = [
                f"Licensed under CC {short} {version}.",
                # Alone, "CC BY 4.0" is too short to tell from other uses of these words.
                *([f"CC {short} {version}"] if kind else []),
                f"Creative Commons {long} {version}",
                f"Creative Commons {long} {version} International License",
            ]
    # The tag comes first, and the longest notice last.
    return {name: (f"SPDX-License-Identifier: {name}", *texts) for name, texts in found.items()}


WORDINGS = _all_wordings()
