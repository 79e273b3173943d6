"""Wordings by which texts state their licence."""

# Names as they stand in short statements, and the licence each means.
NAMES = {
    "Apache License, Version 2.0": "Apache-2.0",
    "BSD 2-Clause License": "BSD-2-Clause",
    "BSD 3-Clause License": "BSD-3-Clause",
    "GNU Affero General Public License, version 3": "AGPL-3.0",
    "GNU General Public License, version 2": "GPL-2.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "GNU Lesser General Public License, version 2.1": "LGPL-2.1",
    "GNU Lesser General Public License, version 3": "LGPL-3.0",
    "ISC License": "ISC",
    "MIT License": "MIT",
    "Mozilla Public License, version 2.0": "MPL-2.0",
}
CREATIVE_COMMONS = {
    "CC BY 4.0": "CC-BY-4.0",
    "CC BY-SA 4.0": "CC-BY-SA-4.0",
    "CC BY-ND 4.0": "CC-BY-ND-4.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
    "CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
}
STATEMENTS = ("Licensed under {}.", "Released under {}.", "This work is licensed under {}.")

# Notices that licences ask to be put in full.
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

# The BSD licences add conditions to those of the shortest.  Their numbers are left out, as many texts have other marks.
BSD_NOTICE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
BSD_ENDORSEMENT = (
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.""",
    """The name of the author may not be used to endorse or promote products derived from this software without specific
prior written permission.""",
)

# The notice of the GNU licences: what it covers, the licence's name, its version, and the licence meant.
GNU_NOTICE = """This {} is free software: you can redistribute it and/or modify it under the terms of the {} as published
by the Free Software Foundation, either {} of the License, or (at your option) any later version."""
GNU = [
    ("program", "GNU General Public License", "version 2", "GPL-2.0"),
    ("program", "GNU General Public License", "version 3", "GPL-3.0"),
    ("library", "GNU Library General Public License", "version 2", "LGPL-2.0"),
    ("library", "GNU Lesser General Public License", "version 2.1", "LGPL-2.1"),
    ("library", "GNU Lesser General Public License", "version 3", "LGPL-3.0"),
    ("program", "GNU Affero General Public License", "version 3", "AGPL-3.0"),
]

# Words that name a licence or its version: only in full and unbroken do they stand for it.
NAMING = sorted({part for name in (*NAMES, *CREATIVE_COMMONS) for part in name.split(", ")}
                | {part for _, name, version, _ in GNU for part in (name, version)} | {"v. 2.0"})


def templates() -> list[tuple[str, str]]:
    """(licence, wording) of every statement and notice."""
    short = [(licence, statement.format(f"the {name}")) for name, licence in NAMES.items() for statement in STATEMENTS]
    creative = [(licence, statement.format(name)) for name, licence in CREATIVE_COMMONS.items() for statement in STATEMENTS]
    gnu = [(licence, GNU_NOTICE.format(*parts)) for *parts, licence in GNU]
    bsd = [("BSD-2-Clause", BSD_NOTICE)]
    for endorsement in BSD_ENDORSEMENT:
        bsd.append(("BSD-3-Clause", f"{BSD_NOTICE} {endorsement}"))
        bsd.append(("BSD-4-Clause", f"{BSD_NOTICE} {BSD_ADVERTISING} {endorsement}"))
    return short + creative + gnu + bsd + list(NOTICES.items())
