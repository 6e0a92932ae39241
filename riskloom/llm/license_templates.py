"""Notice templates for common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice's text and the key phrases that a passage must contain to match it."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that assign their label wherever they occur in a text.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)

# The opening words of each licence's text or standard header.
_STANDARD_WORDING = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        ("apache license", "version 2"),
    ),
    Template("bsd", _BSD_CLAUSES, ("source and binary forms", "are permitted")),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("for any purpose with or without fee", "is hereby granted"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
)

# Names that are sufficient to identify a licence in a short notice.
_NAMES = {
    "apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause"),
    "bsl-1.0": ("Boost Software License",),
    "cc0": ("CC0 1.0", "Creative Commons Zero"),
    "epl": ("Eclipse Public License",),
    "gfdl": ("GNU Free Documentation License",),
    "isc": ("ISC License",),
    "mit": ("MIT License", "MIT Licence"),
    "mpl-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    "reserved": ("All rights reserved",),
}

_SPDX_IDS = ("Apache-2.0", "BSL-1.0", "ISC", "MIT", "MPL-2.0", "Unlicense")

# The GNU licences: label, name and version.
_GNU = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# The Creative Commons licences, mapped from short name to long name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def default_templates() -> list[Template]:
    """Return the built-in licence templates."""
    templates = list(_STANDARD_WORDING)
    exact_phrases = [(label, name) for label, names in _NAMES.items() for name in names]
    for label, name, version in _GNU:
        header = (
            f"you can redistribute it and/or modify it under the terms of the {name} as published "
            f"by the Free Software Foundation, either version {version} of the License"
        )
        for text in (header, f"{name}, version {version}"):
            templates.append(Template(label, text, (name, f"version {version}")))
        exact_phrases.append((label, f"{name} v{version}"))
    for identifier in (*_SPDX_IDS, *(label for label, _, _ in _GNU)):
        exact_phrases.append(
            (identifier.lower(), f"SPDX-License-Identifier: {identifier}")
        )
    for short_name, long_name in _CREATIVE_COMMONS.items():
        for name in (f"CC {short_name}", f"Creative Commons {long_name}"):
            exact_phrases += [
                (f"cc-{short_name.lower()}", f"{name} {v}")
                for v in ("2.0", "3.0", "4.0")
            ]
    return templates + [Template(label, text, (text,)) for label, text in exact_phrases]
