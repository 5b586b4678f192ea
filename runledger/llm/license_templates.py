"""License text templates used by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text and the key phrases that must match exactly (by default, the whole text)."""

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short license mentions, which match only as exact phrases.
MENTIONS = (
    Template("mit_mention", "mit", "under the MIT license"),
    Template("apache_mention", "apache-2", "Apache License, Version 2"),
    Template("cc_by_nc_mention", "cc-by-nc", "CC BY-NC"),
)

# Names and standard notices of common licenses, as officially published.
NOTICES = (
    Template(
        "mit_grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "apache_notice",
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "2.0", "except in compliance"),
    ),
    Template(
        "bsd_conditions",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
        ("in source and binary forms", "are permitted"),
    ),
    Template(
        "bsd_endorsement",
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission.",
        ("endorse or promote products", "prior written permission"),
    ),
    Template(
        "isc_grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Template(
        "gpl_2_notice",
        "gpl-2",
        "is free software; you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation; either version 2 of"
        " the License",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl_3_notice",
        "gpl-3",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation, either version 3 of"
        " the License",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "mpl_notice",
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense_grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    Template("gpl_2_name", "gpl-2", "GNU General Public License, version 2"),
    Template("gpl_3_name", "gpl-3", "GNU General Public License, version 3"),
    Template("lgpl_name", "lgpl", "GNU Lesser General Public License"),
    Template("agpl_name", "agpl", "GNU Affero General Public License"),
    Template("cc_by_name", "cc-by", "Creative Commons Attribution 4.0"),
    Template("cc_by_nc_name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc_by_sa_name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc_by_sa_mention", "cc-by-sa", "CC BY-SA"),
    Template("cc0_name", "cc0", "CC0 1.0"),
    Template("mit_identifier", "mit", "SPDX-License-Identifier: MIT"),
    Template("apache_identifier", "apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("rights_reserved", "all-rights-reserved", "All rights reserved"),
)
