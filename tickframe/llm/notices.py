"""Notices of common licenses by SPDX identifier, as they stand in files."""

from __future__ import annotations

from collections.abc import Iterator

BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
BSD_3 = (
    f"{BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
COMMON = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "MIT License"),
    ("BSD-2-Clause", BSD_2),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", BSD_3),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "New BSD License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "ISC License"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. The software is provided \"as is\""),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("Zlib", "zlib License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Boost Software License 1.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License v. 2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("Artistic-2.0", "Artistic License 2.0"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("OFL-1.1", "SIL Open Font License 1.1"),
    ("MS-PL", "Microsoft Public License"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC0-1.0", "Licensed under CC0"),
    ("CC0-1.0", "https://creativecommons.org/publicdomain/zero/1.0/"),
    ("CC0-1.0", "http://creativecommons.org/publicdomain/zero/1.0/"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
#: Name and versions of the GNU licenses. A notice without a version allows all of them.
GNU = {
    "GPL": ("General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("1.0", "3.0")),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
SCOPES = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def gnu_notices() -> Iterator[tuple[str, str]]:
    for short, (name, versions) in GNU.items():
        grant = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
        yield f"{short}-{'2.0' if short == 'LGPL' else '1.0'}-or-later", f"{grant}."
        for full in versions:
            version = full.removesuffix(".0")
            only, later = f"{short}-{full}-only", f"{short}-{full}-or-later"
            yield only, f"This work is licensed under the GNU {name}, version {version}."
            yield only, f"{grant} as published by the Free Software Foundation, version {version} of the License."
            yield only, f"{grant} version {version} as published by the Free Software Foundation."
            yield later, f"{grant} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
            for written in dict.fromkeys((version, f"v{version}", full, f"v{full}")):
                for number in (f"version {written}", written) if written[0] != "v" else (written,):
                    yield only, f"GNU {name} {number}"
                    yield later, f"GNU {name} {number} or later"
                    yield later, f"GNU {name} {number} or any later version"
                yield only, f"Licensed under {short} {written}"
                yield only, f"Licensed under the {short} {written}"
                yield later, f"Licensed under {short} {written} or later"
                yield later, f"Licensed under the {short} {written} or later"
                yield only, f"Licensed under {short}{written}"
                yield only, f"Licensed under the {short}{written}"


def creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, name in CREATIVE_COMMONS.items():
        for version, scope in SCOPES.items():
            license_id = f"CC-{short}-{version}"
            for written in dict.fromkeys((name, name.replace("NoDerivatives", "NoDerivs"))):
                yield license_id, f"This work is licensed under a Creative Commons {written} {version} {scope} License."
                yield license_id, f"Creative Commons {written} {version}"
            yield license_id, f"Licensed under CC {short} {version}."
            yield license_id, f"CC {short} {version}"
            yield license_id, f"Licensed under {license_id}"
            for scheme in ("http", "https"):
                yield license_id, f"{scheme}://creativecommons.org/licenses/{short.lower()}/{version}/"


def all_notices() -> tuple[tuple[str, str], ...]:
    found = [*COMMON, *gnu_notices(), *creative_commons_notices()]
    names = dict.fromkeys(name for name, _ in found if not name.startswith("LicenseRef-"))
    return (*found, *((name, f"SPDX-License-Identifier: {name}") for name in names))


NOTICES = all_notices()
