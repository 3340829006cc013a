"""Licence text templates. See ``licenses`` for the template syntax."""

_GNU_NOTICE = """under [the terms of|] the GNU {name} License [as published by the Free Software Foundation|]
    [either|] [version {version}|v{version}]"""

# (label, template) pairs for the standard one-line notices and key clauses of public licences.
TEMPLATES = (
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "[licensed|released|distributed|available] under [the terms of|] the MIT [license|licence]",
    ),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of {1-10}, to deal in
        the [Software|Materials] without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies""",
    ),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    (
        "apache-2",
        """[licensed|released|distributed] under the Apache [Software|] License, [Version|] 2.0 [(the "License");|]
        [you may not use this file except in compliance with the License|]""",
    ),
    (
        "bsd",
        """Redistribution and use {0-8} in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    ),
    ("bsd", "SPDX-License-Identifier: BSD-[2|3]-Clause"),
    (
        "isc",
        """Permission to use, copy, modify, [and|and/or] distribute this software for any purpose with or without
        fee is hereby granted""",
    ),
    ("gpl-2", _GNU_NOTICE.format(name="General Public", version=2)),
    ("gpl-3", _GNU_NOTICE.format(name="General Public", version=3)),
    ("lgpl-2", _GNU_NOTICE.format(name="Lesser General Public", version=2)),
    ("lgpl-3", _GNU_NOTICE.format(name="Lesser General Public", version=3)),
    ("agpl-3", _GNU_NOTICE.format(name="Affero General Public", version=3)),
    (
        "mpl-2",
        "[subject to the terms of|under] the Mozilla Public License, [v.|version|] 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "[under|Creative Commons] [the|] CC0 [1.0|]"),
    ("cc-by", "[CC BY|Creative Commons Attribution] [2.0|2.5|3.0|4.0]"),
    ("cc-by-sa", "[CC BY-SA|Creative Commons Attribution-[ShareAlike|Share Alike]]"),
    ("cc-by-nd", "[CC BY-ND|Creative Commons Attribution-[NoDerivatives|NoDerivs]]"),
    ("cc-by-nc", "Creative Commons Attribution-[NonCommercial|Non-Commercial]"),
    ("all-rights-reserved", "[Copyright {1-12}|] All rights reserved"),
)
