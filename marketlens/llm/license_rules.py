"""Signatures of software and content licences.

Patterns are matched against normalised text: lower-case words with single
spaces and no punctuation.  A line reads ``label | keyword | grants | identifiers
| names``; patterns in one column are separated by ``;``, and a column may be
empty.  The keyword must occur in a text before any pattern of its line is
tried, so every pattern must contain it; those that don't have a line of their
own.  Every line stands under a word that all its patterns need, so that most
texts are dismissed by one search.  Grants rank before identifiers, and these before bare names.
"""

#: Phrases that always count, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

SIGNATURES = {
    "licen": r"""
mit | mit | (?:licensed|released|distributed|available) under (?:the )?mit licen[sc]e | spdx license identifier mit;opensource org licenses mit;license mit | mit licen[sc]e;mit style licen[sc]e;mit x11 licen[sc]e
mit-0 | mit | licensed under (?:the )?mit 0 license | spdx license identifier mit 0 | mit no attribution license
apache-2 | apache | licensed under the apache license | apache org licenses license 2 0;spdx license identifier apache 2 0 | apache licen[sc]e(?: version)? 2(?: 0)?;apache 2 0 licen[sc]e;apache software licen[sc]e
apache-1.1 | apache | apache software license version 1 1 | spdx license identifier apache 1 1;apache org licenses license 1 1 | apache license(?: version)? 1 1
gpl-2 | general | under the terms of the gnu general public license(?: as published by the free software foundation)? version 2;licensed under (?:the )?gnu general public license(?: version)? v?2(?: 0)? |  | gnu general public license(?: version)? v?2(?: 0)?
gpl-2 | option | either version 2 of the license or at your option any later version
gpl-2 | spdx |  | spdx license identifier gpl 2 0(?: only| or later)?
gpl-2 | gnu |  | gnu org licenses(?: old licenses)? gpl 2 0
gpl-3 | general | under the terms of the gnu general public license(?: as published by the free software foundation)? version 3;licensed under (?:the )?gnu general public license(?: version)? v?3(?: 0)? |  | gnu general public license(?: version)? v?3(?: 0)?
gpl-3 | option | either version 3 of the license or at your option any later version
gpl-3 | gnu |  | gnu org licenses gpl 3 0
gpl | general | under the terms of the gnu general public license;licensed under the gnu general public license |  | gnu general public licen[sc]e;general public licen[sc]e
gpl | gnu |  | gnu org licenses gpl
gpl-2 | gpl | licensed under (?:the )?gpl ?v?2 | spdx license identifier gpl 2 0(?: only| or later)? | gpl ?v?2 licen[sc]e
gpl-3 | gpl | licensed under (?:the )?gpl ?v?3 | spdx license identifier gpl 3 0(?: only| or later)? | gpl ?v?3 licen[sc]e
lgpl-2.1 | lesser | under the terms of the gnu lesser general public license(?: as published by the free software foundation)? version 2 1 |  | gnu lesser general public license(?: version)? 2 1
lgpl-2.1 | gnu |  | gnu org licenses(?: old licenses)? lgpl 2 1
lgpl-3 | lesser | under the terms of the gnu lesser general public license(?: as published by the free software foundation)? version 3 |  | gnu lesser general public license(?: version)? 3
lgpl-3 | gnu |  | gnu org licenses lgpl 3 0
lgpl | lesser | under the terms of the gnu lesser general public license | gnu lesser gpl license | gnu lesser general public licen[sc]e;lesser general public licen[sc]e
lgpl | lgpl | licensed under (?:the )?lgpl | spdx license identifier lgpl \d \d(?: only| or later)? | lgpl licen[sc]e
lgpl-2 | library | under the terms of the gnu library general public license |  | gnu library general public licen[sc]e
lgpl-2 | gnu |  | gnu org licenses old licenses lgpl 2 0
agpl-3 | affero | under the terms of the gnu affero general public license |  | gnu affero general public licen[sc]e
agpl-3 | gnu |  | gnu org licenses agpl(?: 3 0)?
agpl-3 | agpl | licensed under (?:the )?agpl(?: ?v?3)? | spdx license identifier agpl 3 0(?: only| or later)? | agpl(?: ?v?3)? licen[sc]e
gfdl | documentation | under the terms of the gnu free documentation license |  | gnu free documentation licen[sc]e
gfdl | gnu |  | gnu org licenses fdl
bsd-2 | bsd | licensed under (?:the )?(?:simplified bsd|bsd 2 clause) licen[sc]e | spdx license identifier bsd 2 clause;opensource org licenses bsd 2 clause | bsd 2 clause licen[sc]e;simplified bsd licen[sc]e;freebsd licen[sc]e
bsd-3 | bsd | licensed under (?:the )?(?:new bsd|modified bsd|bsd 3 clause) licen[sc]e | spdx license identifier bsd 3 clause;opensource org licenses bsd 3 clause | bsd 3 clause licen[sc]e;new bsd licen[sc]e;modified bsd licen[sc]e;revised bsd licen[sc]e
bsd-4 | bsd | licensed under (?:the )?original bsd licen[sc]e | spdx license identifier bsd 4 clause | bsd 4 clause licen[sc]e;original bsd licen[sc]e
0bsd | bsd | licensed under (?:the )?zero clause bsd | spdx license identifier 0bsd | zero clause bsd licen[sc]e
bsd | bsd | governed by a bsd style license;licensed under (?:the )?bsd | license bsd | bsd(?: style)? licen[sc]e
isc | isc | licensed under (?:the )?isc licen[sc]e | spdx license identifier isc;opensource org licenses isc | isc licen[sc]e
mpl-2 | mozilla | subject to the terms of the mozilla public license v(?:ersion)? ?2 0 | mozilla org mpl 2 0 license | mozilla public license(?: version)? 2(?: 0)?
mpl-1.1 | mozilla | subject to the mozilla public license version 1 1 | mozilla org mpl mpl 1 1 license | mozilla public license(?: version)? 1 1
mpl | mozilla | licensed under the mozilla public license | mozilla org licenses | mozilla public licen[sc]e
mpl-2 | mpl | licensed under (?:the )?mpl 2 0 | spdx license identifier mpl 2 0 | mpl 2 0 licen[sc]e
epl-2 | eclipse | under the terms of the eclipse public license(?: v)? 2 0 | eclipse org legal epl 2 0 license | eclipse public license(?: version)? 2(?: 0)?
epl-1 | eclipse | under the terms of the eclipse public license v1 0 | eclipse org legal epl v10 license | eclipse public license(?: version)? 1(?: 0)?
edl-1 | eclipse | under the terms of the eclipse distribution license | eclipse org org documents edl v10 license | eclipse distribution licen[sc]e
epl | epl | licensed under (?:the )?epl | spdx license identifier epl \d 0 | epl licen[sc]e
cddl-1 | cddl | subject to the terms of the cddl license | spdx license identifier cddl 1 \d | cddl licen[sc]e
cddl-1 | development | subject to the terms of the common development and distribution license |  | common development and distribution licen[sc]e
cddl-1 | cddl |  | sun com cddl license
cpl-1 | common | under the terms of the common public license |  | common public licen[sc]e
cpl-1 | spdx |  | spdx license identifier cpl 1 0
ibm-pl | ibm | under the terms of the ibm public license |  | ibm public licen[sc]e
ibm-pl | spdx |  | spdx license identifier ipl 1 0
artistic-2 | artistic | under the terms of the artistic license 2 0 | spdx license identifier artistic 2 0 | artistic license(?: version)? 2(?: 0)?
artistic-1 | artistic | under the same terms as perl itself.{0,40} artistic license | spdx license identifier artistic 1 0 | artistic licen[sc]e
boost-1 | boost | distributed under the boost software license | boost org license 1 0 | boost software licen[sc]e
boost-1 | spdx |  | spdx license identifier bsl 1 0
busl-1.1 | business | use of this software is governed by the business source license |  | business source licen[sc]e
busl-1.1 | spdx |  | spdx license identifier busl 1 1
zlib | zlib | licensed under (?:the )?zlib licen[sc]e | spdx license identifier zlib;opensource org licenses zlib | zlib(?: libpng)? licen[sc]e
libpng | libpng | released under the libpng license | spdx license identifier libpng(?: 2 0)? | libpng licen[sc]e
unlicense | unlicense | released under the unlicense | spdx license identifier unlicense;unlicense org | the unlicense
wtfpl | wtfpl | licensed under (?:the )?wtfpl | spdx license identifier wtfpl | wtfpl licen[sc]e
python-2 | python | under the python software foundation license |  | python software foundation licen[sc]e
python-2 | spdx |  | spdx license identifier (?:psf|python) 2 0
php-3 | php | subject to version 3 \d* ?of the php license | php net license 3 | php licen[sc]e
ruby | ruby | under the same terms as ruby license | spdx license identifier ruby | ruby licen[sc]e
postgresql | postgresql | released under the postgresql license | spdx license identifier postgresql | postgresql licen[sc]e
openssl | openssl | licensed under the openssl license | spdx license identifier openssl | openssl licen[sc]e
ofl-1.1 | font | licensed under the sil open font license |  | (?:sil )?open font licen[sc]e
ofl-1.1 | sil |  | scripts sil org ofl license
ofl-1.1 | ofl | licensed under (?:the )?ofl | spdx license identifier ofl 1 1 | ofl licen[sc]e
eupl-1.2 | european | licensed under the european union public licen[sc]e |  | european union public licen[sc]e
eupl-1.2 | joinup |  | joinup ec europa eu software page eupl licence
eupl-1.2 | eupl | licensed under the eupl | spdx license identifier eupl 1 \d | eupl licen[sc]e
ms-pl | microsoft | governed by the microsoft public license |  | microsoft public licen[sc]e
ms-pl | spdx |  | spdx license identifier ms pl
ms-rl | microsoft | governed by the microsoft reciprocal license |  | microsoft reciprocal licen[sc]e
ms-rl | spdx |  | spdx license identifier ms rl
osl-3 | open | licensed under the open software license version 3 0 |  | open software licen[sc]e
osl-3 | spdx |  | spdx license identifier osl 3 0
afl-3 | academic | licensed under the academic free license |  | academic free licen[sc]e
afl-3 | spdx |  | spdx license identifier afl \d \d
odbl-1 | database | made available under the open database license |  | open database licen[sc]e
odbl-1 | opendatacommons |  | opendatacommons org licenses odbl
odc-by | attribution | made available under the open data commons attribution license |  | open data commons attribution licen[sc]e
odc-by | opendatacommons |  | opendatacommons org licenses by
pddl | domain | made available under the public domain dedication and license |  | public domain dedication and licen[sc]e
pddl | opendatacommons |  | opendatacommons org licenses pddl
elastic-2 | elastic | licensed under the elastic license | spdx license identifier elastic 2 0 | elastic licen[sc]e
sspl-1 | server | licensed under the server side public license |  | server side public licen[sc]e
sspl-1 | spdx |  | spdx license identifier sspl 1 0
ncsa | illinois | licensed under the university of illinois ncsa open source license |  | illinois ncsa open source licen[sc]e
ncsa | spdx |  | spdx license identifier ncsa
w3c | w3c | distributed under the w3c software (?:and document )?license | spdx license identifier w3c | w3c(?: software)? licen[sc]e
cc-by-nc-sa | creative | licensed under a creative commons attribution non ?commercial share ?alike | creativecommons org licenses by nc sa | creative commons attribution non ?commercial share ?alike(?: \d 0)?(?: international)? licen[sc]e
cc-by-nc-nd | creative | licensed under a creative commons attribution non ?commercial no ?deriv\w+ | creativecommons org licenses by nc nd | creative commons attribution non ?commercial no ?deriv\w+(?: \d 0)?(?: international)? licen[sc]e
cc-by-nc | creative | licensed under a creative commons attribution non ?commercial | creativecommons org licenses by nc | creative commons attribution non ?commercial(?: \d 0)?(?: international)? licen[sc]e
cc-by-sa | creative | licensed under a creative commons attribution share ?alike | creativecommons org licenses by sa | creative commons attribution share ?alike(?: \d 0)?(?: international)? licen[sc]e
cc-by-nd | creative | licensed under a creative commons attribution no ?deriv\w+ | creativecommons org licenses by nd | creative commons attribution no ?deriv\w+(?: \d 0)?(?: international)? licen[sc]e
cc-by | creative | licensed under a creative commons attribution | creativecommons org licenses by | creative commons attribution(?: \d 0)?(?: international)? licen[sc]e
""",
    "apache": r"""
apache-2 | apache | (?:released|distributed|available) under (?:the )?apache
""",
    "cc": r"""
cc-by-nc-sa | cc | licensed under (?:a )?cc by nc sa | spdx license identifier cc by nc sa \d 0 | cc by nc sa(?: \d 0)?
cc-by-nc-nd | cc | licensed under (?:a )?cc by nc nd | spdx license identifier cc by nc nd \d 0 | cc by nc nd(?: \d 0)?
cc-by-nc | cc | licensed under (?:a )?cc by nc | spdx license identifier cc by nc \d 0 | cc by nc \d 0
cc-by-sa | cc | licensed under (?:a )?cc by sa | spdx license identifier cc by sa \d 0 | cc by sa(?: \d 0)?
cc-by-nd | cc | licensed under (?:a )?cc by nd | spdx license identifier cc by nd \d 0 | cc by nd(?: \d 0)?
cc-by | cc | licensed under (?:a )?cc by | spdx license identifier cc by \d 0 | cc by(?: \d 0)?
""",
    "cc0": r"""
cc0-1 | cc0 | (?:released|licensed|available) under cc0 | spdx license identifier cc0 1 0 | cc0(?: 1 0)?(?: universal)?
""",
    "reserved": r"""
all-rights-reserved | reserved | all rights (?:are )?reserved | copyright .{0,60}all rights reserved | rights reserved
""",
    "permission": r"""
mit | permission | permission is hereby granted free of charge to any person obtaining a copy | the above copyright notice and this permission notice shall be included | without prior written permission of the authors
isc | permission | permission to use copy modify and or distribute this software for any purpose | this permission notice appear in all copies | permission to use copy modify and distribute this software
""",
    "redistribut": r"""
bsd | redistribut | redistribution and use in source and binary forms with or without modification are permitted | redistributions of source code must retain the above copyright notice | redistributions in binary form must reproduce
""",
    "domain": r"""
public-domain | domain | (?:dedicated|released|placed) (?:in)?to the public domain;this work is in the public domain | creativecommons org publicdomain(?: zero)?.{0,8}domain | public domain dedication
""",
}
