"""Text templates matched by the license scan."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text and its label. An `exact` template must match word for word.

    Other templates allow minor edits, except in the `required` words, which distinguish similar licenses.
    """

    label: str
    text: str
    exact: bool = False
    required: str = ""


PHRASE_TEMPLATES = (
    LicenseTemplate("cc-by", "cc by", exact=True),
    LicenseTemplate("gpl", "general public license", exact=True),
    LicenseTemplate("reserved", "all rights reserved", exact=True),
)

# Standard short notices for common licenses, and the opening words of their grant clauses.
NOTICE_TEMPLATES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", exact=True),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        required="Apache 2",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", exact=True),
    LicenseTemplate(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", exact=True
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    LicenseTemplate(
        "cc0", "has waived all copyright and related or neighboring rights to this work"
    ),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", exact=True),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", exact=True),
    LicenseTemplate("mit", "under the MIT License", exact=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        required="Mozilla 2",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
