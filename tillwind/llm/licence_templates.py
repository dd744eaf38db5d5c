"""Templates for common licence names, SPDX identifiers and standard licence headers."""

from tillwind.llm.licences import LicenceTemplate

# Phrases whose counts and positions are reported individually in the licence report.
BASE_PHRASES = (
    LicenceTemplate("mit", "under the MIT License"),
    LicenceTemplate("apache-2", "Apache License, Version 2"),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
)

_GNU_LICENCES = {
    "gpl-2": ("GNU General Public License", "version 2"),
    "gpl-3": ("GNU General Public License", "version 3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "lgpl-3": ("GNU Lesser General Public License", "version 3"),
    "agpl-3": ("GNU Affero General Public License", "version 3"),
}
_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the {} as published by the Free"
    " Software Foundation, either {} of the License"
)

_SPDX_NAMES = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "cc0": "CC0-1.0",
    "unlicense": "Unlicense",
}

NOTICES = (
    *(
        LicenceTemplate(label, ", ".join(parts))
        for label, parts in _GNU_LICENCES.items()
    ),
    *(
        LicenceTemplate(label, _GNU_HEADER.format(*parts), parts)
        for label, parts in _GNU_LICENCES.items()
    ),
    *(
        LicenceTemplate(label, f"SPDX-License-Identifier: {name}")
        for label, name in _SPDX_NAMES.items()
    ),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("hereby granted, free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("Redistribution and use", "are permitted provided"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("Permission to use, copy, modify", "with or without fee is hereby granted"),
    ),
    LicenceTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
        coverage=0.6,
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenceTemplate("cc-by", "CC BY 4.0"),
    LicenceTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenceTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate("cc0", "CC0 1.0 Universal"),
    LicenceTemplate("all-rights-reserved", "All rights reserved"),
)
