"""Names and standard notices of common licenses, as published by their stewards."""

from __future__ import annotations

from typing import NamedTuple

NOTICE_SCORE = 0.7


class Template(NamedTuple):
    """Reference text for a license and the minimum similarity a span needs to match it. Names must be unique."""

    name: str
    label: str
    text: str
    min_score: float = 1.0


CORE_NAMES = (
    Template("gpl-name", "gpl", "GNU General Public License"),
    Template("apache-name", "apache", "Apache License"),
    Template("cc-by-name", "cc-by", "CC BY"),
    Template("mit-name", "mit", "MIT License"),
)

OTHER_NAMES = (
    Template("agpl-name", "agpl", "GNU Affero General Public License"),
    Template("lgpl-name", "lgpl", "GNU Lesser General Public License"),
    Template("gpl-2-name", "gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3-name", "gpl-3", "GNU General Public License, version 3"),
    Template("apache-2-name", "apache-2", "Apache License, Version 2.0"),
    Template("mpl-name", "mpl", "Mozilla Public License"),
    Template("bsd-name", "bsd", "BSD License"),
    Template("cc-by-nc-name", "cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd-name", "cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa-name", "cc-by-sa", "CC BY-SA"),
    Template("reserved", "all-rights-reserved", "All rights reserved"),
)

NOTICES = tuple(
    Template(f"{label}-notice", label, text, NOTICE_SCORE)
    for label, text in {
        "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
            compliance with the License. You may obtain a copy of the License at""",
        "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
            provided that the following conditions are met: Redistributions of source code must retain the above
            copyright notice, this list of conditions and the following disclaimer.""",
        "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
            General Public License as published by the Free Software Foundation, either version 3 of the License, or
            (at your option) any later version.""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
            is hereby granted, provided that the above copyright notice and this permission notice appear in all
            copies.""",
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
            associated documentation files (the "Software"), to deal in the Software without restriction, including
            without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
            copies of the Software""",
        "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
            MPL was not distributed with this file, You can obtain one at""",
        "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
            modify, publish, use, compile, sell, or distribute this software""",
    }.items()
)

TEMPLATES = CORE_NAMES + OTHER_NAMES + NOTICES
