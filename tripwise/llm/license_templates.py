"""Notice templates for common licenses, using the wording of the official license texts."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice template. Matching ignores case and ASCII punctuation.

    Attributes:
        label: The license label reported for a match. Several templates may share a label.
        text: The notice text.
        key_phrases: The phrases in the text that must match verbatim. Defaults to the entire text.
        slack: The maximum distance, in words, between part of a match and its expected position.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    slack: int = 0


# Names that identify a license family but not a version.
FAMILY_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# GNU licenses: short name, full name and published versions.
_GNU = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)

# Creative Commons licenses: abbreviation and full name.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _notice_template(label: str, text: str, *key_phrases: str) -> Template:
    return Template(label, text, key_phrases, slack=4)


def _gnu_notice_templates(
    short_name: str, name: str, version: str
) -> tuple[Template, ...]:
    label = f"{short_name}-{float(version)}"
    grant = f"under the terms of the {name} as published by the Free Software Foundation, either version {version}"
    return (
        _notice_template(label, grant, name, f"version {version}"),
        Template(label, f"{name}, version {version}"),
        Template(label, f"{name} v{version}"),
    )


_NOTICES = (
    _notice_template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        "Apache License",
        "2.0",
    ),
    _notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "free of charge",
        "to deal in the Software without restriction",
    ),
    _notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        "for any purpose with or without fee is hereby granted",
    ),
    _notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "Redistribution and use in source and binary forms",
        "are permitted",
    ),
    _notice_template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License",
        "2.0",
    ),
    _notice_template(
        "mpl-2.0", "Mozilla Public License Version 2.0", "Mozilla Public License", "2.0"
    ),
    _notice_template(
        "epl-2.0", "Eclipse Public License v. 2.0", "Eclipse Public License", "2.0"
    ),
    _notice_template(
        "bsl-1.0",
        "Boost Software License, Version 1.0",
        "Boost Software License",
        "1.0",
    ),
    _notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered software",
        "public domain",
    ),
    Template("cc0-1.0", "CC0 1.0"),
    *(
        notice
        for short, name, versions in _GNU
        for v in versions
        for notice in _gnu_notice_templates(short, name, v)
    ),
    *(
        Template(f"cc-{terms}-{v}", f"CC {terms} {v}")
        for terms in _CREATIVE_COMMONS
        for v in ("3.0", "4.0")
    ),
    *(
        Template(f"cc-{terms}-4.0", f"Creative Commons {name} 4.0")
        for terms, name in _CREATIVE_COMMONS.items()
    ),
)

_SPDX_LABELS = sorted(
    {notice.label for notice in _NOTICES} - {"bsd"} | {"bsd-2-clause", "bsd-3-clause"}
)

TEMPLATES = (
    *FAMILY_NAMES,
    *_NOTICES,
    *(Template(label, f"SPDX-License-Identifier: {label}") for label in _SPDX_LABELS),
    Template("all-rights-reserved", "All rights reserved"),
)
