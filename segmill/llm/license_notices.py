"""Licence templates: the text of each notice and the key phrases required to match it."""

from typing import NamedTuple


class Template(NamedTuple):
    """A ``text`` that identifies licence ``label``. A match requires all ``key_phrases``, or the full text if none."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The names of the three most common licences.
LICENSE_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Opening sentences, standard notices and short identifiers of widely used licences.
LICENSE_NOTICES = (
    Template(
        "agpl",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        ("Affero General Public License",),
    ),
    Template("apache", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
        ("Apache License, Version 2.0",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("Redistribution and use in source and binary forms", "are permitted"),
    ),
    Template("cc-by", "CC BY 4.0"),
    Template(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", ("CC BY-NC",)),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "Licensed under CC BY-ND 4.0", ("CC BY-ND",)),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", ("CC BY-SA",)),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    Template(
        "epl",
        "made available under the terms of the Eclipse Public License",
        ("Eclipse Public License",),
    ),
    Template(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("Permission to use, copy, modify", "with or without fee"),
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        ("Lesser General Public License",),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("Permission is hereby granted, free of charge", "without restriction"),
    ),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        ("Mozilla Public License",),
    ),
    Template("proprietary", "All rights reserved"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software", "public domain"),
    ),
)
