"""Signatures taken from the wording of licenses: their titles, notices, file headers and addresses.

Patterns read lower-case words between single spaces, without punctuation: "2.0" is "2 0", "and/or"
is "and or". Each starts with plain words, by which texts are chosen that it is tried on.
"""

from __future__ import annotations

#: Identifiers of the SPDX list, in words, with the label of the license.
SPDX = {
    "0bsd": "0bsd", "afl 3 0": "afl-3", "agpl 3 0": "agpl-3", "apache 1 1": "apache-1.1", "apache 2 0": "apache-2",
    "artistic 1 0": "artistic-1", "artistic 2 0": "artistic-2", "beerware": "beerware", "bsd 1 clause": "bsd-1",
    "bsd 2 clause": "bsd-2", "bsd 3 clause": "bsd-3", "bsd 4 clause": "bsd-4", "bsl 1 0": "boost-1", "busl 1 1": "busl-1.1",
    "cc by 3 0": "cc-by", "cc by 4 0": "cc-by", "cc by nc 4 0": "cc-by-nc", "cc by nc nd 4 0": "cc-by-nc-nd",
    "cc by nc sa 4 0": "cc-by-nc-sa", "cc by nd 4 0": "cc-by-nd", "cc by sa 3 0": "cc-by-sa", "cc by sa 4 0": "cc-by-sa",
    "cc0 1 0": "cc0-1", "cddl 1 0": "cddl-1", "cddl 1 1": "cddl-1.1", "cecill 2 1": "cecill-2", "ecl 2 0": "ecl-2",
    "epl 1 0": "epl-1", "epl 2 0": "epl-2", "eupl 1 1": "eupl-1.1", "eupl 1 2": "eupl-1.2", "gfdl 1 3": "gfdl-1.3",
    "gpl 2 0": "gpl-2", "gpl 3 0": "gpl-3", "isc": "isc", "lgpl 2 0": "lgpl-2", "lgpl 2 1": "lgpl-2.1", "lgpl 3 0": "lgpl-3",
    "lppl 1 3c": "lppl-1.3", "mit": "mit", "mit 0": "mit-0", "mpl 1 1": "mpl-1.1", "mpl 2 0": "mpl-2", "ms pl": "ms-pl",
    "ncsa": "ncsa", "odbl 1 0": "odbl-1", "ofl 1 1": "ofl-1.1", "openssl": "openssl", "osl 3 0": "osl-3", "postgresql": "postgresql",
    "psf 2 0": "python-2", "python 2 0": "python-2", "unlicense": "unlicense", "upl 1 0": "upl-1", "wtfpl": "wtfpl", "zlib": "zlib",
}

#: Labels and patterns of permissive software licenses.
PERMISSIVE = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit-0", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided as is"),
    ("x11", "except as contained in this notice the name of the x consortium shall not be used in advertising"),
    ("curl", "except as contained in this notice the name of a copyright holder shall not be used in advertising"),
    ("json", "the software shall be used for good not evil"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?(?:with or )?without fee is hereby granted"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-2", "the views and conclusions contained in the software and documentation are those of the authors and should not be interpreted as representing official policies"),
    ("bsd-3", "neither the name (?:[^ ]+ ){1,15}nor the names of (?:its|their|other) contributors may be used to endorse or promote products derived from this software"),
    ("bsd-3", "the name of the author may not be used to endorse or promote products derived from this software"),
    ("bsd-4", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-3-clear", "no express or implied licenses to any party s patent rights are granted by this license"),
    ("ncsa", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers"),
    ("ncsa", "university of illinois ncsa open source license"),
    ("apache-2", "apache license version 2(?: 0)?(?: january 2004)?"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2", "licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("apache-2", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-1.1", "this product includes software developed by the apache software foundation"),
    ("apache-1", "this product includes software developed by the apache group for use in the apache http server project"),
    ("boost-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("boost-1", "distributed under the boost software license version 1 0"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("libpng-2", "this copy of the libpng notices is provided for your convenience"),
    ("upl-1", "permission is hereby granted to any person obtaining a copy of this software associated documentation and or data"),
    ("openssl", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("openssl", "this product includes cryptographic software written by eric young"),
    ("php-3", "this source file is subject to version 3 01? of the php license"),
    ("php-3", "this product includes php software freely available from"),
    ("python-2", "this license agreement is between the python software foundation"),
    ("python-cnri", "this license agreement is between the corporation for national research initiatives"),
    ("python-beopen", "beopen python open source license agreement version 1"),
    ("ruby", "you can redistribute it and or modify it under either the terms of the 2 clause bsdl"),
    ("perl", "you can redistribute it and or modify it under the same terms as (?:the )?perl"),
    ("artistic-1", "the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control"),
    ("artistic-2", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("w3c", "by obtaining (?:using and or copying )?this work you the licensee agree that you have read understood and will comply with the following terms"),
    ("unicode", "permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files and any associated documentation"),
    ("ecl-2", "licensed under the educational community license version 2 0"),
    ("afl-3", "licensed under the academic free license version 3 0"),
    ("ms-pl", "microsoft public license"),
    ("vim", "vim is charityware you can use and copy it as much as you like"),
    ("beerware", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("wtfpl", "do what the fuck you want to public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software"),
]

#: Labels and patterns of software licenses that ask for the same terms on changed copies.
COPYLEFT = [
    ("gpl-1", "gnu general public license version 1 february 1989"),
    ("gpl-2", "gnu general public license version 2 june 1991"),
    ("gpl-3", "gnu general public license version 3 29 june 2007"),
    ("lgpl-2", "gnu library general public license version 2 june 1991"),
    ("lgpl-2.1", "gnu lesser general public license version 2 1 february 1999"),
    ("lgpl-3", "gnu lesser general public license version 3 29 june 2007"),
    ("agpl-3", "gnu affero general public license version 3 19 november 2007"),
    ("gpl-2", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is intended"),
    ("gpl-3", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-3", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("gpl", "you should have received a copy of the gnu general public license along with"),
    ("lgpl", "you should have received a copy of the gnu (?:lesser|library) general public license along with"),
    ("agpl-3", "you should have received a copy of the gnu affero general public license along with"),
    ("gpl-linking-exception", "as a special exception the copyright holders of this library give you permission to link this library with independent modules"),
    ("gcc-exception", "gcc runtime library exception"),
    ("mpl-1", "the contents of this file are subject to the mozilla public license version 1 0"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("npl-1.1", "the contents of this file are subject to the netscape public license version 1 1"),
    ("epl-1", "this program and the accompanying materials are made available under the terms of the eclipse public license v ?1 0"),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license (?:v ?)?2 0"),
    ("epl", "the accompanying program is provided under the terms of this eclipse public license"),
    ("cpl-1", "the accompanying program is provided under the terms of this common public license"),
    ("ipl-1", "the accompanying program is provided under the terms of this ibm public license"),
    ("cddl-1", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("cddl-1.1", "common development and distribution license cddl version 1 1"),
    ("eupl-1.1", "licensed under the eupl version 1 1"),
    ("eupl-1.2", "licensed under the eupl(?: version)? 1 2"),
    ("cecill-2", "this software is governed by the cecill license under french law"),
    ("cecill-b", "this software is governed by the cecill b license under french law"),
    ("cecill-c", "this software is governed by the cecill c license under french law"),
    ("osl-3", "licensed under the open software license version 3 0"),
    ("ms-rl", "microsoft reciprocal license"),
    ("qpl-1", "the q public license version 1 0"),
    ("sleepycat", "redistributions in any form must be accompanied by information on how to obtain complete source code"),
    ("lppl-1.3", "this work may be distributed and or modified under the conditions of the latex project public license"),
]

#: Labels and patterns of licenses for texts, data, fonts and models.
WORKS = [
    ("gfdl-1.1", "gnu free documentation license version 1 1"),
    ("gfdl-1.2", "gnu free documentation license version 1 2"),
    ("gfdl-1.3", "gnu free documentation license version 1 3"),
    ("cc-by", "creative commons attribution 4 0 international public license"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international public license"),
    ("cc-by-nd", "creative commons attribution noderivatives 4 0 international public license"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international public license"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike 4 0 international public license"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives 4 0 international public license"),
    ("cc0-1", "has waived all copyright and related or neighboring rights"),
    ("cc0-1", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0-1", "the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights"),
    ("public-domain", "this work has been identified as being free of known restrictions under copyright law"),
    ("public-domain", "is a work of the united states government and is not subject to copyright"),
    ("gutenberg", "this ebook is for the use of anyone anywhere (?:in the united states and most other parts of the world )?at no cost and with almost no restrictions whatsoever"),
    ("ofl-1.1", "this font software is licensed under the sil open font license version 1 1"),
    ("ofl-1.1", "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects"),
    ("bitstream-vera", "permission is hereby granted free of charge to any person obtaining a copy of the fonts accompanying this license"),
    ("ubuntu-font-1", "this licence allows the licensed fonts to be used studied modified and redistributed freely"),
    ("odbl-1", "is made available under the open database license"),
    ("dbcl-1", "any rights in individual contents of the database are licensed under the database contents license"),
    ("pddl-1", "is made available under the public domain dedication and license"),
    ("odc-by-1", "is made available under the open data commons attribution license"),
    ("cdla-permissive-1", "community data license agreement permissive version 1 0"),
    ("cdla-permissive-2", "community data license agreement permissive version 2 0"),
    ("cdla-sharing-1", "community data license agreement sharing version 1 0"),
    ("ogl-uk-2", "contains public sector information licensed under the open government licence v2 0"),
    ("ogl-uk-3", "contains public sector information licensed under the open government licence v3 0"),
    ("etalab-2", "licence ouverte open licence version 2 0"),
    ("dl-de-by-2", "datenlizenz deutschland namensnennung version 2 0"),
    ("dl-de-zero-2", "datenlizenz deutschland zero version 2 0"),
    ("llama-2", "llama 2 community license agreement"),
    ("llama-3", "llama 3(?: [123])? community license agreement"),
    ("gemma", "gemma is provided under and subject to the gemma terms of use"),
    ("openrail-m", "creativeml open ?rail m"),
    ("bigscience-rail", "bigscience (?:bloom )?rail license v ?1 0"),
]

#: Labels and patterns of terms that forbid or restrict what open licenses allow.
RESTRICTED = [
    ("sspl-1", "server side public license"),
    ("busl-1.1", "business source license 1 1"),
    ("busl-1.1", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("elastic-2", "you may not provide the software to third parties as a hosted or managed service"),
    ("commons-clause", "commons clause license condition v1 0"),
    ("polyform-noncommercial-1", "polyform noncommercial license 1 0 0"),
    ("polyform-shield-1", "polyform shield license 1 0 0"),
    ("proprietary", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "no part of this (?:publication|book|work) may be reproduced"),
    ("proprietary", "this material may not be published broadcast rewritten or redistributed"),
]

#: Labels and patterns of the addresses under which licenses are published.
ADDRESSES = [
    ("apache-2", "apache org licenses license 2 0"),
    ("gpl", "gnu org licenses gpl(?: \\d 0)?"),
    ("gpl-2", "gnu org licenses old licenses gpl 2 0"),
    ("lgpl", "gnu org licenses lgpl(?: \\d 0)?"),
    ("lgpl-2.1", "gnu org licenses old licenses lgpl 2 1"),
    ("agpl-3", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu org licenses fdl(?: 1 \\d)?"),
    ("mit", "opensource org licenses mit(?: license)?"),
    ("bsd-2", "opensource org licenses bsd 2 clause"),
    ("bsd-3", "opensource org licenses bsd 3 clause"),
    ("isc", "opensource org licenses isc(?: license)?"),
    ("mpl-2", "mozilla org mpl 2 0"),
    ("mpl-1.1", "mozilla org mpl mpl 1 1"),
    ("epl-1", "eclipse org legal epl v10"),
    ("epl-2", "eclipse org legal epl (?:2 0|v20)"),
    ("boost-1", "boost org license 1 0"),
    ("unlicense", "unlicense org"),
    ("wtfpl", "wtfpl net"),
    ("ofl-1.1", "scripts sil org ofl"),
    ("odbl-1", "opendatacommons org licenses odbl"),
    ("pddl-1", "opendatacommons org licenses pddl"),
    ("odc-by-1", "opendatacommons org licenses by"),
    ("ogl-uk-3", "nationalarchives gov uk doc open government licence version 3"),
    ("cc-by", "creativecommons org licenses by \\d \\d"),
    ("cc-by-sa", "creativecommons org licenses by sa \\d \\d"),
    ("cc-by-nd", "creativecommons org licenses by nd \\d \\d"),
    ("cc-by-nc", "creativecommons org licenses by nc \\d \\d"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa \\d \\d"),
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd \\d \\d"),
    ("cc0-1", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons org publicdomain mark 1 0"),
]
