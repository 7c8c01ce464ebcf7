"""The ordered signature rules of the license scan.

Rules match texts reduced to lower-case words with one space between them.
A rule's priority is 1 for tags and addresses that name one license, 2 for full
license names and 3 for sentences or short names; lower numbers win.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: str


# Phrases whose places are always reported, whatever other rules say.
BASE_PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Every pattern below needs one of these; a text without any is not searched.
ROOTS = (
    "licen", "spdx", "creative commons", "cc by", "cc0", "permission", "redistribut", "substantial portions",
    "endorse or promote", "all advertising materials", "misrepresented", "public domain", "all rights reserved",
    "proprietary and", "unauthori", "distributed under", "released under", "available under", "published under",
    "bsd 2 clause", "bsd 3 clause", "bsd 4 clause", "mit no attribution", "mozilla public",
    "copyright", "this product includes", "consortium shall not", "gnu", "copy of the mpl", "eclipse public",
    "terms of the common development", "obtaining a copy", "altered source", "buy me a beer", "same terms as perl",
    "for good not evil", "may be reproduced",
)

# License identifiers of the SPDX list, each found as a tag and as an address on the list's site.
SPDX_IDS = (
    "0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0 BSD-2-Clause "
    "BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 "
    "CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CPAL-1.0 CPL-1.0 ECL-2.0 EFL-2.0 "
    "Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ICU IPL-1.0 ISC LGPL-2.0 "
    "LGPL-2.1 LGPL-3.0 LPL-1.02 LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 "
    "OFL-1.1 OSL-3.0 PDDL-1.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby SSPL-1.0 Sleepycat UPL-1.0 "
    "Unlicense Vim W3C WTFPL X11 Zlib ZPL-2.1"
).split()

VERSION = r"(?: (?:version|v))?(?: \d+){0,2}"

# Full names: label, keyword that every match holds, pattern.
NAMES = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e" + VERSION),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e" + VERSION),
    ("lgpl", "library", r"(?:gnu )?library general public licen[sc]e" + VERSION),
    ("gpl", "general", r"(?:gnu )?general public licen[sc]e" + VERSION),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e" + VERSION),
    ("apache", "apache", r"apache (?:software )?licen[sc]e" + VERSION),
    ("mit", "mit", r"mit (?:expat )?licen[sc]e"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("mit-0", "no attribution", r"mit no attribution"),
    ("bsd-2-clause", "clause", r"(?:2|two) clause (?:simplified )?bsd licen[sc]e|bsd 2 clause"),
    ("bsd-3-clause", "clause", r"(?:3|three) clause bsd licen[sc]e|bsd 3 clause"),
    ("bsd-4-clause", "clause", r"(?:4|four) clause bsd licen[sc]e|bsd 4 clause"),
    ("bsd-2-clause", "simplified", r"simplified bsd licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised) bsd licen[sc]e"),
    ("bsd", "bsd", r"bsd (?:style )?licen[sc]e"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e" + VERSION),
    ("epl", "eclipse", r"eclipse public licen[sc]e" + VERSION),
    ("edl", "eclipse", r"eclipse distribution licen[sc]e"),
    ("eupl", "european", r"european union public licen[sc]e" + VERSION),
    ("cddl", "distribution", r"common development and distribution licen[sc]e" + VERSION),
    ("cpl", "common", r"common public licen[sc]e" + VERSION),
    ("isc", "isc", r"isc licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("boost", "boost", r"boost software licen[sc]e" + VERSION),
    ("artistic", "artistic", r"(?:perl )?artistic licen[sc]e" + VERSION),
    ("ofl", "font", r"(?:sil )?open font licen[sc]e" + VERSION),
    ("osl", "open", r"open software licen[sc]e" + VERSION),
    ("afl", "academic", r"academic free licen[sc]e" + VERSION),
    ("ecl", "educational", r"educational community licen[sc]e" + VERSION),
    ("odbl", "database", r"open (?:data commons )?(?:open )?database licen[sc]e"),
    ("odc-by", "commons", r"open data commons attribution licen[sc]e"),
    ("pddl", "dedication", r"public domain dedication and licen[sc]e"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?" + VERSION),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike" + VERSION),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial" + VERSION),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(?:ative)?s?" + VERSION),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike" + VERSION),
    ("cc-by", "creative", r"creative commons attribution" + VERSION),
    ("cc", "creative", r"creative commons(?: licen[sc]e)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: \d \d)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: \d \d)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: \d \d)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: \d \d)?"),
    ("cc-by-sa", "cc", r"cc by sa(?: \d \d)?"),
    ("cc-by", "cc", r"cc by(?: \d \d)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "want", r"do what the fuck you want to public licen[sc]e"),
    ("sspl", "server", r"server side public licen[sc]e"),
    ("busl", "business", r"business source licen[sc]e" + VERSION),
    ("elastic", "elastic", r"elastic licen[sc]e" + VERSION),
    ("polyform", "polyform", r"polyform (?:noncommercial|shield|strict|small business|perimeter) licen[sc]e"),
    ("upl", "permissive", r"universal permissive licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("python", "python", r"python software foundation licen[sc]e"),
    ("php", "php", r"php licen[sc]e"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("lppl", "latex", r"latex project public licen[sc]e"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("w3c", "w3c", r"w3c software (?:notice and )?licen[sc]e"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e"),
    ("openrail", "rail", r"(?:creativeml |bigscience )?open ?rail(?: m)? licen[sc]e"),
    ("0bsd", "zero", r"(?:bsd zero clause|zero clause bsd) licen[sc]e"),
    ("0bsd", "0bsd", r"0bsd licen[sc]e"),
    ("apsl", "apple", r"apple public source licen[sc]e" + VERSION),
    ("blueoak", "blue oak", r"blue oak model licen[sc]e" + VERSION),
    ("cecill-b", "cecill", r"cecill b(?: free software)? licen[sc]e"),
    ("cecill-c", "cecill", r"cecill c(?: free software)? licen[sc]e"),
    ("cecill", "cecill", r"cecill(?: free software)? licen[sc]e" + VERSION),
    ("cpal", "attribution", r"common public attribution licen[sc]e" + VERSION),
    ("efl", "eiffel", r"eiffel forum licen[sc]e" + VERSION),
    ("hpnd", "historical", r"historical permission notice and disclaimer licen[sc]e"),
    ("icu", "icu", r"icu licen[sc]e"),
    ("unicode", "unicode", r"unicode (?:terms of use )?licen[sc]e" + VERSION),
    ("ipl", "ibm", r"ibm public licen[sc]e" + VERSION),
    ("lpl", "lucent", r"lucent public licen[sc]e" + VERSION),
    ("mulanpsl", "mulan", r"mulan permissive software licen[sc]e" + VERSION),
    ("mulanpubl", "mulan", r"mulan public licen[sc]e" + VERSION),
    ("psf", "psf", r"psf licen[sc]e" + VERSION),
    ("qpl", "public", r"q public licen[sc]e" + VERSION),
    ("sleepycat", "sleepycat", r"sleepycat (?:public |software )?licen[sc]e"),
    ("zpl", "zope", r"zope public licen[sc]e" + VERSION),
    ("aladdin", "aladdin", r"aladdin free public licen[sc]e"),
    ("apl", "adaptive", r"adaptive public licen[sc]e" + VERSION),
    ("beerware", "beer", r"beer ?ware licen[sc]e"),
    ("bittorrent", "bittorrent", r"bittorrent open source licen[sc]e"),
    ("bsd-3-clause-clear", "clear", r"clear bsd licen[sc]e"),
    ("bsd-4-clause", "original", r"original bsd licen[sc]e"),
    ("bzip2", "bzip2", r"bzip2(?: and libbzip2)? licen[sc]e"),
    ("c-uda", "computational", r"computational use of data agreement licen[sc]e"),
    ("catosl", "trusted", r"computer associates trusted open source licen[sc]e"),
    ("cc-sampling", "creative", r"creative commons (?:noncommercial )?sampling(?: plus)?" + VERSION),
    ("cc-pd", "creative", r"creative commons public domain(?: mark)?" + VERSION),
    ("cdla-permissive", "community data", r"community data licen[sc]e agreement permissive"),
    ("cdla-sharing", "community data", r"community data licen[sc]e agreement sharing"),
    ("cern-ohl", "cern", r"cern open hardware licen[sc]e" + VERSION),
    ("clarified-artistic", "clarified", r"clarified artistic licen[sc]e"),
    ("commons-clause", "commons", r"commons clause licen[sc]e condition"),
    ("cua-opl", "cua", r"cua office public licen[sc]e"),
    ("curl", "curl", r"curl licen[sc]e"),
    ("dsl", "design", r"design science licen[sc]e"),
    ("entessa", "entessa", r"entessa public licen[sc]e"),
    ("eudatagrid", "datagrid", r"eu datagrid software licen[sc]e"),
    ("fair", "fair", r"fair(?: source)? licen[sc]e"),
    ("frameworx", "frameworx", r"frameworx open licen[sc]e"),
    ("fsl", "functional", r"functional source licen[sc]e"),
    ("free-art", "free art", r"free art licen[sc]e" + VERSION),
    ("ftl", "freetype", r"freetype(?: project)? licen[sc]e"),
    ("gemma", "gemma", r"gemma licen[sc]e"),
    ("hippocratic", "hippocratic", r"hippocratic licen[sc]e"),
    ("ijg", "jpeg", r"independent jpeg group licen[sc]e"),
    ("imlib2", "imlib2", r"imlib2 licen[sc]e"),
    ("intel", "intel", r"intel open source licen[sc]e"),
    ("jasper", "jasper", r"jasper licen[sc]e" + VERSION),
    ("json", "json", r"json licen[sc]e"),
    ("latex2e", "latex2e", r"latex2e licen[sc]e"),
    ("libpng", "libpng", r"libpng licen[sc]e"),
    ("libtiff", "libtiff", r"libtiff licen[sc]e"),
    ("liliq", "libre", r"licence libre du quebec"),
    ("llama", "llama", r"llama \d(?: \d)? community licen[sc]e"),
    ("miros", "miros", r"miros licen[sc]e"),
    ("motosoto", "motosoto", r"motosoto open source licen[sc]e"),
    ("naumen", "naumen", r"naumen public licen[sc]e"),
    ("nasa", "nasa", r"nasa open source agreement licen[sc]e"),
    ("nethack", "nethack", r"nethack general public licen[sc]e"),
    ("nokia", "nokia", r"nokia open source licen[sc]e"),
    ("npl", "netscape", r"netscape public licen[sc]e" + VERSION),
    ("nposl", "profit", r"non profit open software licen[sc]e" + VERSION),
    ("oclc", "oclc", r"oclc research public licen[sc]e"),
    ("ogl", "government", r"open government licen[sc]e" + VERSION),
    ("oldap", "openldap", r"openldap public licen[sc]e" + VERSION),
    ("opl", "publication", r"open publication licen[sc]e" + VERSION),
    ("ogtsl", "group", r"open group test suite licen[sc]e"),
    ("parity", "parity", r"parity public licen[sc]e" + VERSION),
    ("prosperity", "prosperity", r"prosperity public licen[sc]e" + VERSION),
    ("rpl", "reciprocal", r"reciprocal public licen[sc]e" + VERSION),
    ("rpsl", "real", r"realnetworks public source licen[sc]e" + VERSION),
    ("ricoh", "ricoh", r"ricoh source code public licen[sc]e"),
    ("simpl", "simple", r"simple public licen[sc]e" + VERSION),
    ("sissl", "industry", r"sun industry standards source licen[sc]e"),
    ("spl", "sun", r"sun public licen[sc]e" + VERSION),
    ("watcom", "watcom", r"sybase open watcom public licen[sc]e"),
    ("tcl", "tcl", r"tcl(?: tk)? licen[sc]e"),
    ("vsl", "vovida", r"vovida software licen[sc]e" + VERSION),
    ("wxwindows", "wxwindows", r"wxwindows library licen[sc]e"),
    ("xnet", "x net", r"x net licen[sc]e"),
    ("yahoo", "yahoo", r"yahoo public licen[sc]e"),
    ("zend", "zend", r"zend(?: engine)? licen[sc]e"),
]

# Sentences that are part of a license's text or of its usual notice.
SENTENCES = [
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "substantial", r"shall be included in all copies or substantial portions of the software"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general"),
    ("agpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu affero general"),
    ("apache", "compliance", r"you may not use this file except in compliance with the license"),
    ("mpl", "mozilla", r"subject to the terms of the mozilla public"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "encumbered", r"free and unencumbered software released into the public domain"),
    ("public-domain", "domain", r"(?:dedicated|released|placed) (?:in|to|into) the public domain"),
    ("boost", "boost", r"distributed under the boost software"),
    ("proprietary", "rights", r"all rights reserved"),
    ("proprietary", "confidential", r"proprietary and confidential"),
    ("proprietary", "unauthori", r"unauthori[sz]ed (?:copying|reproduction|distribution) of this"),
    ("mit", "permission", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("x11", "consortium", r"name of the x consortium shall not be used in advertising"),
    ("hpnd", "permission", r"permission to use copy modify and distribute this software and its documentation for any purpose"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    ("apache", "perpetual", r"perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache", "apache", r"this product includes software developed (?:at|by) the apache software foundation"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("php", "php", r"this product includes php software"),
    ("gpl", "gnu", r"you should have received a copy of the gnu general public"),
    ("lgpl", "gnu", r"you should have received a copy of the gnu (?:lesser|library) general public"),
    ("agpl", "gnu", r"you should have received a copy of the gnu affero general public"),
    ("gpl", "freedom", r"licenses for most software (?:and other practical works )?are designed to take away your freedom"),
    ("gfdl", "document", r"modify this document under the terms of the gnu free documentation"),
    ("mpl", "mpl", r"if a copy of the mpl was not distributed with this file you can obtain one"),
    ("epl", "eclipse", r"made available under the terms of the eclipse public"),
    ("cddl", "development", r"subject to the terms of the common development and distribution"),
    ("boost", "organization", r"free of charge to any person or organization obtaining a copy of the software"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("unlicense", "dedicate", r"dedicate any and all copyright interest in the software to the public domain"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("artistic", "perl", r"modify it under the same terms as perl itself"),
    ("ofl", "font", r"this font software is licensed under the sil open font"),
    ("cc0", "waived", r"waived all copyright and related or neighboring rights"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("proprietary", "reproduced", r"no part of this (?:publication|book|work|document) may be reproduced"),
    ("non-commercial", "commercial", r"licen[sc]ed for non ?commercial use only"),
]

# Short names count as a license only after a verb that grants one.
GRANTED = r"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of the )?"
SHORT_NAMES = "agpl apache artistic bsd cddl epl eupl gfdl gpl isc lgpl mit mpl ofl wtfpl zlib".split()


def spdx_rules() -> list[Rule]:
    """Two rules for every SPDX identifier: its tag in a file header and its page's address."""
    rules = []
    for name in SPDX_IDS:
        words = name.lower().replace("-", " ").replace(".", " ")
        suffix = r"(?: or later| only)?"
        rules.append(Rule(name.lower(), 1, "spdx", rf"spdx licen[sc]e identifier {words}{suffix}"))
        rules.append(Rule(name.lower(), 1, "spdx", rf"spdx org licenses {words}"))
    return rules


RULES = [
    *spdx_rules(),
    *(Rule(label, 2, keyword, pattern) for label, keyword, pattern in NAMES),
    *(Rule(label, 3, keyword, pattern) for label, keyword, pattern in SENTENCES),
    *(Rule(name, 3, name, rf"{GRANTED}{name}{VERSION}") for name in SHORT_NAMES),
]
