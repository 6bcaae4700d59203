"""Templates for common license notices, labelled with their SPDX identifiers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Notice ``text`` for a ``license``. ``required`` words distinguish it from similar ones."""

    license: str
    text: str
    required: str = ""


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_GNU = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# SPDX identifier, kind and version of each GNU license.
_GNU_FAMILY = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# Abbreviation and full name of each Creative Commons license variant.
_COMMONS_FAMILY = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def _named(spdx_id: str, name: str, required: str) -> LicenseTemplate:
    return LicenseTemplate(spdx_id, f"Licensed under {name}", required)


LICENSE_TEMPLATES = (
    LicenseTemplate("MIT", _MIT, "sublicense"),
    LicenseTemplate("ISC", _ISC, "fee"),
    LicenseTemplate("BSD-2-Clause", _BSD, "redistributions"),
    LicenseTemplate("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE, "endorse"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache 2"),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla 2"),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "reserved"
    ),
    _named("MIT", "the MIT License", "MIT License"),
    _named("ISC", "the ISC License", "ISC License"),
    _named("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    _named("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    _named("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    _named("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    _named("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        template
        for spdx_id, kind, version in _GNU_FAMILY
        for template in (
            LicenseTemplate(
                spdx_id, _GNU.format(kind=kind, version=version), f"{kind} {version}"
            ),
            _named(
                spdx_id,
                f"the GNU {kind} Public License, version {version}",
                f"{kind} {version}",
            ),
        )
    ),
    *(
        _named(f"CC-{abbreviation}-{version}", f"{name} {version}", f"{name} {version}")
        for abbreviation, full_name in _COMMONS_FAMILY
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
)
