"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 license",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0",),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0"),
    "Unlicense": ("the Unlicense",),
}
# The GNU licenses and their versions.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2", "2.1", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
# Creative Commons conditions and the licenses that combine them.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
# Standard headers, distinctive license excerpts, and the "All rights reserved" notice.
_LICENSE_TEXTS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer.",
    "BSD-3-Clause": "Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def _generate_templates() -> Iterator[tuple[str, str]]:
    for license_id, names in _LICENSE_NAMES.items():
        for name in names:
            yield license_id, f"under {name}"
            yield license_id, f"terms of {name}"
    for family, name, versions in _GNU_LICENSES:
        for version in versions:
            license_id = f"{family}-{float(version)}"
            yield license_id, f"{name}, version {version}"
            yield license_id, f"{name} v{version}"
            yield license_id, f"{name} as published by the Free Software Foundation, either version {version} of the"
    for code in _CREATIVE_COMMONS:
        full_name = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        for version in ("3.0", "4.0"):
            yield f"CC-{code}-{version}", f"CC {code} {version}"
            yield f"CC-{code}-{version}", f"Creative Commons {full_name} {version}"
    yield from _LICENSE_TEXTS.items()


def load_templates(directory: Traversable) -> list[tuple[str, str]]:
    """Load full license texts from a directory of ``<license>.txt`` files, such as the SPDX license list."""
    text_files = (file for file in directory.iterdir() if file.name.endswith(".txt"))
    return sorted(
        (file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in text_files
    )


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in ``(license_id, text)`` pairs, where each text is a notice, a header or a full license."""
    return [
        *_generate_templates(),
        *load_templates(files("matchform.llm") / "license_texts"),
    ]
