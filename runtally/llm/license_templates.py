"""License names and standard notices used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for the license ``label``. If ``phrase`` is set, its words must match consecutively."""

    label: str
    text: str
    phrase: bool = False


NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("cc-by", "CC BY", phrase=True),
    Template("mit", "MIT License", phrase=True),
)

# License versions and variants. Also matched as phrases, since a few scattered words would be a false positive.
VARIANT_TEMPLATES = (
    Template("agpl", "GNU Affero General Public", phrase=True),
    Template("all-rights-reserved", "All rights reserved", phrase=True),
    Template("apache-2.0", "Apache License, Version 2.0", phrase=True),
    Template("cc-by", "Creative Commons Attribution", phrase=True),
    Template("cc-by-nc", "CC BY-NC", phrase=True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", phrase=True),
    Template("cc-by-nd", "CC BY-ND", phrase=True),
    Template("cc-by-sa", "CC BY-SA", phrase=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", phrase=True),
    Template("cc0", "CC0 1.0 Universal", phrase=True),
    Template("lgpl", "GNU Lesser General Public", phrase=True),
)

# Distinctive sentences from the official license notices.
NOTICE_TEMPLATES = (
    Template(
        "apache",
        "You may not use this file except in compliance with the License. You may obtain a copy of the "
        "License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License. If a copy of the MPL "
        "was not distributed with this file",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = NAME_TEMPLATES + VARIANT_TEMPLATES + NOTICE_TEMPLATES
