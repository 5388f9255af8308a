"""Phrases and text templates used to detect common licenses."""

from collections.abc import Mapping, Sequence

# License names, matched as consecutive words anywhere in the text.
PHRASES: Mapping[str, str] = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Excerpts from license texts and standard notices, plus common one-line declarations.
TEMPLATES: Mapping[str, Sequence[str]] = {
    "agpl": (
        "Licensed under the GNU Affero General Public License",
        "free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation",
    ),
    "all-rights-reserved": ("All rights reserved",),
    "apache": (
        "Licensed under the Apache License",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    ),
    "bsd": (
        "Released under the BSD License",
        "SPDX-License-Identifier: BSD-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "cc-by": (
        "Licensed under CC BY",
        "Licensed under a Creative Commons Attribution License",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC",
        "Licensed under a Creative Commons Attribution-NonCommercial License",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND",
        "Licensed under a Creative Commons Attribution-NoDerivatives License",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA",
        "Licensed under a Creative Commons Attribution-ShareAlike License",
    ),
    "cc0": (
        "CC0 1.0 Universal",
        "To the extent possible under law, has waived all copyright and related or neighboring rights to this work",
    ),
    "gpl": (
        "Licensed under the GNU General Public License",
        "SPDX-License-Identifier: GPL",
        "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License",
        "free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation",
    ),
    "mit": (
        "Licensed under the MIT License",
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "mpl": (
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
