"""Text templates for detecting common licenses, labeled with their SPDX identifiers.

The templates cover the licenses' public names and the standard notices attached to licensed works.
"""

from __future__ import annotations

from collections.abc import Iterator

NOTICES = [
    ("All-Rights-Reserved", "All rights reserved."),
    ("MIT", "the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
]

GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
CC_VERSIONS = ["2.0", "3.0", "4.0"]


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for spdx_id, (variant, version) in GNU_LICENSES.items():
        yield spdx_id, f"GNU {variant} Public License, version {version}"
        yield (
            spdx_id,
            f"under the terms of the GNU {variant} Public License as published by the Free Software "
            f"Foundation, either version {version} of the License",
        )


def _cc_notices() -> Iterator[tuple[str, str]]:
    for terms in CC_LICENSES:
        full_name = "-".join(CC_TERMS[term] for term in terms.split("-"))
        for version in CC_VERSIONS:
            yield f"CC-{terms}-{version}", f"CC {terms} {version}"
            yield f"CC-{terms}-{version}", f"Creative Commons {full_name} {version}"


TEMPLATES = (*NOTICES, *_gnu_notices(), *_cc_notices())
