"""Licence notices by SPDX identifier: short forms, standard headers and the marks of full texts.

A full text is known by its title and by sentences that no other licence has, so it is found
in any layout, whole or in part.
"""

from __future__ import annotations

import re

_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library General", "2"),
        "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
        "AGPL-3.0": ("Affero General", "3")}

# What a notice calls a licence.
_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "MIT": ["the MIT License", "MIT"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License",
                     "the BSD License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the MPL 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the EPL 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "OFL-1.1": ["the SIL Open Font License, Version 1.1"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal License", "the CC0 License"],
}
for _id, (_kind, _version) in _GNU.items():
    _short = _id.split("-")[0]
    _NAMES[_id] = [f"the GNU {_kind} Public License, version {_version}", f"the GNU {_kind} Public License v{_version}",
                   f"the {_short}v{_version}", f"the {_short} v{_version}", f"the {_short}v{_version} License"]
    # Without a version, the name alone.
    _NAMES.setdefault(_short, []).extend([f"the GNU {_kind} Public License", f"the GNU {_short}", f"the {_short}"])
for _id, _kind in _CREATIVE.items():
    for _version, _reach in (("4.0", "International"), ("3.0", "Unported")):
        _NAMES[f"CC-{_id}-{_version}"] = [f"CC {_id} {_version}", f"a Creative Commons {_kind} {_version} {_reach} License",
                                          f"a Creative Commons {_kind} {_version} License"]

_FRAMES = ["{}", "Licensed under {}.", "Released under {}.", "This project is licensed under {}.",
           "This work is licensed under {}."]

_TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined "
                   "by Sections 1 through 9 of this document."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
                     "file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
                "display, distribute, execute, and transmit the Software, and to prepare derivative works of the "
                "Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the "
                "following:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
                  "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
                  "means."),
    ("OFL-1.1", "SIL Open Font License Version 1.1 - 26 February 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "\"Covered Software\" means Source Code Form to which the initial Contributor has attached the notice in "
                "Exhibit A, the Executable Form of such Source Code Form, and Modifications of such Source Code Form, in "
                "each case including portions thereof."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "This General Public License applies to most of the Free Software Foundation's software and to any other "
                "program whose authors commit to using it."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", "This license, the Lesser General Public License, applies to some specially designated software "
                 "packages--typically libraries--of the Free Software Foundation and other authors who decide to use it."),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version "
                 "3 of the GNU General Public License, supplemented by the additional permissions listed below."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of "
                 "works, specifically designed to ensure cooperation with the community in the case of network server "
                 "software."),
    ("CC0-1.0", "Certain owners wish to permanently relinquish those rights to a Work for the purpose of contributing to "
                "a commons of creative, cultural and scientific works (\"Commons\") that the public can reliably and "
                "without fear of later claims of infringement build upon, modify, incorporate in other works, reuse and "
                "redistribute as freely as possible in any form whatsoever and for any purposes, including without "
                "limitation commercial purposes."),
]


def _tells(frame: str, call: str) -> bool:
    """Whether the name makes up enough of a notice that one with another name is unlike it."""
    common = sum(word in ("the", "a", "GNU") for word in call.split()[:2])
    before, name = len(frame.split()) - 1 + common, len(re.findall(r"[^\W_]+", call)) - common
    return 2 * (before - 1) < 0.8 * (2 * before + name - 1)


def _templates() -> list[tuple[str, str]]:
    out = list(_TEXTS)
    for name, calls in _NAMES.items():
        for call in calls:
            bare = call.removeprefix("the ").removeprefix("a ")
            out += [(name, frame.format(call)) for frame in _FRAMES if _tells(frame, call)]
            out += [(name, bare), (name, f"License: {bare}")]
    for name, (kind, version) in _GNU.items():
        out.append((name, f"GNU {name.split('-')[0]}, version {version}"))
        for thing in ("program", "library") if name.startswith("L") else ("program",):
            start = (f"This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU "
                     f"{kind} Public License as published by the Free Software Foundation; ")
            out += [(name, f"{start}either version {version} of the License, or (at your option) any later version."),
                    (name, f"{start}version {version} of the License.")]
    for name, kind in _CREATIVE.items():
        out.append((f"CC-{name}-4.0", "By exercising the Licensed Rights (defined below), You accept and agree to be bound "
                                      f"by the terms and conditions of this Creative Commons {kind} 4.0 International "
                                      "Public License (\"Public License\")."))
    return list(dict.fromkeys(out))


TEMPLATES = _templates()
