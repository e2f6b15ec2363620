"""Names and standard notices of common licences, and synthetic training data generated from them."""

import random
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

UNKNOWN = "unknown"


class LicenseFamily(NamedTuple):
    """The names and standard notice texts of a licence family."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


# Names, SPDX identifiers and opening sentences of the licences, as officially published.
FAMILIES = {
    "AGPL": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0")
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Software License", "Apache-2.0"),
        (
            "Unless required by applicable law or agreed to in writing, software distributed under "
            'the License is distributed on an "AS IS" BASIS.',
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-style license", "BSD 2-Clause", "BSD 3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
        ),
    ),
    "CC-BY": LicenseFamily(("Creative Commons Attribution", "CC BY 3.0", "CC BY 4.0")),
    "CC-BY-NC": LicenseFamily(
        (
            "Creative Commons Attribution-NonCommercial",
            "CC BY-NC",
            "CC BY-NC-ND",
            "CC BY-NC-SA",
        )
    ),
    "CC-BY-ND": LicenseFamily(
        ("Creative Commons Attribution-NoDerivatives", "CC BY-ND")
    ),
    "CC-BY-SA": LicenseFamily(("Creative Commons Attribution-ShareAlike", "CC BY-SA")),
    "GPL": LicenseFamily(
        ("GNU General Public License", "GNU GPL", "GPL-2.0", "GPL-3.0")
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted.",
            "SPDX-License-Identifier: ISC",
        ),
    ),
    "LGPL": LicenseFamily(
        ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0")
    ),
    "MIT": LicenseFamily(
        ("MIT License",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files.",
            "SPDX-License-Identifier: MIT",
        ),
    ),
    "MPL": LicenseFamily(("Mozilla Public License", "MPL-2.0")),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "Public Domain Dedication"),
        (
            "This work is dedicated to the public domain.",
            "This is free and unencumbered software released into the public domain.",
        ),
    ),
}

# Sentence templates that grant a licence by name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "Text is available under the {}; additional terms may apply.",
    "You can redistribute it and/or modify it under the terms of the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
VERSION_SUFFIXES = (
    "",
    "",
    ", Version 2.0",
    ", version 3",
    " 4.0",
    " 4.0 International License",
)
COPYRIGHT_PREFIXES = (
    "",
    "",
    "Copyright (c) The authors. ",
    "Copyright by its contributors. ",
)

# Hard negatives: fictitious licences, and sentences that use licence vocabulary but grant nothing.
UNKNOWN_LICENSE_NAMES = (
    "Harbor Public License",
    "Meadow Software License",
    "General Commons License",
)
HARD_NEGATIVES = (
    "She renewed her driving license at the public office.",
    "The bar is licensed under the terms of the county.",
    "He studied at MIT and was released from the program.",
    "The Apache helicopter was released under the command of a general.",
    "The general public may use the commons free of charge.",
    "The gnu lives under the open sky.",
    "Version 2.0 of the software runs on BSD and in Mozilla browsers.",
    "All seats are reserved, and all rights of way are kept free.",
    "Permission was granted to copy the creative work by hand.",
    "The attribution of the painting is a matter of public debate in this domain.",
    "Send a copy by mail and cc the authors.",
)


def generate_synthetic_paragraphs(
    families: Mapping[str, LicenseFamily], rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield ``(label, paragraph)`` examples for each family, plus hard negatives labelled ``UNKNOWN``."""
    for label, family in {
        **families,
        UNKNOWN: LicenseFamily(UNKNOWN_LICENSE_NAMES, HARD_NEGATIVES),
    }.items():
        for template, name, version in product(
            GRANT_TEMPLATES, family.names, VERSION_SUFFIXES
        ):
            yield label, rng.choice(COPYRIGHT_PREFIXES) + template.format(
                name + version
            )
        for notice, prefix, _ in product(family.notices, COPYRIGHT_PREFIXES, range(5)):
            yield label, prefix + notice
