"""Names and standard notices of common licenses, as published by their stewards."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text to search for and the ``label`` for its matches. ``name`` must be unique."""

    name: str
    label: str
    text: str


LICENSE_NAMES = (
    LicenseTemplate("mit-name", "mit", "MIT License"),
    LicenseTemplate("apache-name", "apache", "Apache License"),
    LicenseTemplate("gpl-name", "gpl", "General Public License"),
)

NOTICES = (
    LicenseTemplate(
        "mit-grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate(
        "apache-header",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "gpl-header",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    ),
    LicenseTemplate("lgpl-name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl-name", "agpl", "Affero General Public License"),
    LicenseTemplate(
        "bsd-grant",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    LicenseTemplate(
        "isc-grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate("mpl-name", "mpl", "Mozilla Public License"),
    LicenseTemplate(
        "mpl-header",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense-grant",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
    LicenseTemplate("cc0-name", "cc0", "CC0 1.0"),
    LicenseTemplate("cc-by-code", "cc-by", "CC BY 4.0"),
    LicenseTemplate(
        "cc-by-name", "cc-by", "Creative Commons Attribution 4.0 International"
    ),
    LicenseTemplate("cc-by-sa-code", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate(
        "cc-by-sa-name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"
    ),
    LicenseTemplate("cc-by-nc-code", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate(
        "cc-by-nc-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"
    ),
    LicenseTemplate("rights-reserved", "proprietary", "All rights reserved"),
)

TEMPLATES = LICENSE_NAMES + NOTICES
