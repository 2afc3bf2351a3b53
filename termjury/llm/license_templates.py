"""Default templates for license detection, keyed by SPDX identifier."""

import itertools

# The names used to refer to each license in notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-1.1": ["the Apache License, Version 1.1"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "EPL-1.0": ["the Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["the Eclipse Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.2": ["the GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# The Creative Commons licenses are combinations of these terms.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

# Grant clauses and standard file headers of common public licenses.
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names
        of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def default_templates() -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs for one-line notices, file headers and grant clauses."""
    names = dict(_LICENSE_NAMES)
    for terms, version in itertools.product(_CC_LICENSES, _CC_VERSIONS):
        full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        names[f"CC-{terms}-{version}"] = [
            f"CC {terms} {version}",
            f"a Creative Commons {full_name} {version}",
        ]
    notices = [
        (license_id, f"{verb} under {name}")
        for license_id, aliases in names.items()
        for verb, name in itertools.product(("Licensed", "Released"), aliases)
    ]
    return [*notices, *_LICENSE_TEXTS.items()]
