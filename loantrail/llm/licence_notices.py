"""Notice templates used to train the licence classifier and confirm its predictions."""

# Standard short notices and distinctive sentences from the published licence text, by family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the"
        " LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "isc": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL, version 2 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the GNU LGPL, version 2.1 or later.",
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ),
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form or by any means"
        " without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and"
        " confidential.",
    ),
}

# Other ways to say "Licensed under".
NOTICE_PREFIXES = (
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is published under the terms of",
)

# Synthetic text that resembles a notice but grants no licence of a known family.
HARD_NEGATIVES = (
    "Licensed under the Harbour Community License, Version 2.0.",
    "Licensed under the Northern Public License, version 3 or later.",
    "Licensed under a commercial agreement; see the LICENSE file.",
    "SPDX-License-Identifier: LicenseRef-Custom-1.0",
    "You may not drive without a license, and you can obtain a copy at the office.",
    "She studied at MIT and now works on free software.",
    "The Apache server and the GNU compiler run on BSD as well.",
    "The general public was not permitted to use the library without permission.",
    "All seats are reserved, and all rights of way remain open.",
    "The story has been in the public eye since it was published by the foundation.",
    "Version 4.0 was released under pressure, with or without the following changes.",
    "Mozilla and Creative Commons are international organisations.",
    "No part of the program is free of charge for any person.",
)
