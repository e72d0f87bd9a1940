"""Signature rules for licence statements, written against lower-cased words between single spaces.

A family has a keyword that its statements must contain, a regular expression for its name and the
label to report.  Every family is looked for in each phrasing, which gives the ordered rule list:
the first phrasing is the surest.  Signatures recognise the wording of licence texts and file headers
that do not give the licence's name.
"""

import re

# keyword | name as a regular expression | label
FAMILIES = """
gnu|(?:the )?gnu affero general public licen[sc]e(?: as published by the free software foundation)?|agpl
gnu|(?:the )?gnu (?:lesser|library) general public licen[sc]e|lgpl
gnu|(?:the )?gnu free documentation licen[sc]e|gfdl
gnu|(?:the )?gnu general public licen[sc]e|gpl
gnu|(?:the )?gnu gpl|gpl
gpl|(?:the )?gpl(?: ?v?[123])?|gpl
lgpl|(?:the )?lgpl(?: ?v?[23])?|lgpl
agpl|(?:the )?agpl(?: ?v?3)?|agpl
apache|(?:the )?apache(?: software)? licen[sc]e|apache
apache|apache 2 0|apache
asl|asl 2 0|apache
mit|(?:the )?mit(?: x11)? licen[sc]e|mit
expat|(?:the )?expat licen[sc]e|mit
x11|(?:the )?x11 licen[sc]e|x11
cc|(?:the )?cc by nc sa|cc-by-nc-sa
cc|(?:the )?cc by nc nd|cc-by-nc-nd
cc|(?:the )?cc by nc|cc-by-nc
cc|(?:the )?cc by sa|cc-by-sa
cc|(?:the )?cc by nd|cc-by-nd
cc|(?:the )?cc by|cc-by
cc0|cc0(?: 1 0)?(?: universal)?|cc0
commons|(?:a |the )?creative commons attribution non ?commercial share ?alike|cc-by-nc-sa
commons|(?:a |the )?creative commons attribution non ?commercial no ?deriv(?:ative|ativ)e?s|cc-by-nc-nd
commons|(?:a |the )?creative commons attribution non ?commercial|cc-by-nc
commons|(?:a |the )?creative commons attribution share ?alike|cc-by-sa
commons|(?:a |the )?creative commons attribution no ?derivatives|cc-by-nd
commons|(?:a |the )?creative commons attribution|cc-by
commons|(?:a |the )?creative commons zero|cc0
bsd|(?:the )?(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?|bsd-2-clause
bsd|(?:the )?(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?|bsd-3-clause
bsd|(?:the )?(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?|bsd-4-clause
bsd|(?:the |a )?bsd(?: style)? licen[sc]e|bsd
0bsd|0bsd|0bsd
mozilla|(?:the )?mozilla public licen[sc]e|mpl
mpl|(?:the )?mpl(?: ?[12] [01])?|mpl
eclipse|(?:the )?eclipse public licen[sc]e|epl
eclipse|(?:the )?eclipse distribution licen[sc]e|bsd-3-clause
european|(?:the )?european union public licen[sc]e|eupl
eupl|(?:the )?eupl(?: ?v?1 [0-2])?|eupl
common|(?:the )?common development and distribution licen[sc]e|cddl
cddl|(?:the )?cddl(?: 1 [01])?|cddl
common|(?:the )?common public licen[sc]e|cpl
artistic|(?:the )?(?:perl )?artistic licen[sc]e|artistic
isc|(?:the )?isc licen[sc]e|isc
zlib|(?:the )?zlib(?: libpng)? licen[sc]e|zlib
boost|(?:the )?boost software licen[sc]e|bsl
unlicense|(?:the )?unlicense|unlicense
wtfpl|(?:the )?wtfpl|wtfpl
sil|(?:the )?sil open font licen[sc]e|ofl
font|(?:the )?open font licen[sc]e|ofl
python|(?:the )?python software foundation licen[sc]e|psf
postgresql|(?:the )?postgresql licen[sc]e|postgresql
php|(?:the )?php licen[sc]e|php
openssl|(?:the )?openssl licen[sc]e|openssl
database|(?:the )?open (?:data commons )?(?:open )?database licen[sc]e|odbl
odbl|(?:the )?odbl|odbl
government|(?:the )?open government licen[sc]e|ogl
business|(?:the )?business source licen[sc]e|busl
server|(?:the )?server side public licen[sc]e|sspl
elastic|(?:the )?elastic licen[sc]e|elastic
microsoft|(?:the )?microsoft public licen[sc]e|ms-pl
microsoft|(?:the )?microsoft reciprocal licen[sc]e|ms-rl
academic|(?:the )?academic free licen[sc]e|afl
cecill|(?:the )?cecill(?: ?[abc])?(?: licen[sc]e)?|cecill
ruby|(?:the )?ruby licen[sc]e|ruby
domain|(?:the )?public domain|public-domain
proprietary|(?:a |the )?proprietary licen[sc]e|proprietary
""".strip().splitlines()

# How a statement may be worded around the name, surest first, and how sure it makes us.
PHRASINGS = (
    ("spdx licen[sc]e identifier {name}", 1.0),
    ("(?:dual |re)?licen[sc]ed under (?:the terms of )?{name}", 0.95),
    ("(?:released|distributed|published|available|provided|redistribute it and or modify it) under "
     "(?:the terms of )?{name}", 0.9),
    ("(?:dedicated to|released (?:in)?to|subject to(?: the terms of)?|see|terms of) {name}", 0.8),
    ("{name}", 0.6),
)

# Short names mean a licence only inside a statement, never alone.
TOO_SHORT_ALONE = ("gpl", "lgpl", "agpl", "mpl", "cc0", "cddl", "eupl", "odbl", "asl", "domain", "cecill")


# keyword | characteristic sentence as a regular expression | label
SIGNATURES = """
hereby|permission is hereby granted free of charge(?: to any person obtaining a copy of this software and associated documentation files)?|mit
hereby|permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation|bsl
hereby|permission is hereby granted free of charge to any person obtaining a copy of the font software|ofl
hereby|permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted|0bsd
hereby|permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice|isc
agreement|permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement|postgresql
redistribution|redistribution and use in source and binary forms(?: with or without modification are permitted)?|bsd
endorse|neither the names? of (?:[^ ]+ ){1,15}may be used to endorse or promote products|bsd-3-clause
advertising|all advertising materials mentioning features or use of this software must display|bsd-4-clause
applicable|unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis|apache
copyleft|the gnu general public license is a free copyleft license|gpl
cooperation|specifically designed to ensure cooperation with the community in the case of network server software|agpl
mpl|if a copy of the mpl was not distributed with this file|mpl
accompanying|the accompanying program is provided under the terms of this eclipse public license|epl
plainly|altered source versions must be plainly marked as such|zlib
unencumbered|this is free and unencumbered software released into the public domain|unlicense
waived|waived all copyright and related or neighbou?ring rights|cc0
credit|you must give appropriate credit provide a link to the license and indicate if changes were made|cc-by
remix|if you remix transform or build upon the material you must distribute your contributions under the same license|cc-by-sa
remix|if you remix transform or build upon the material you may not distribute the modified material|cc-by-nd
commercial|you may not use the material for commercial purposes|cc-by-nc
intent|the intent of this document is to state the conditions under which a package may be copied|artistic
psf|psf is making python (?:[^ ]+ ){0,4}available to licensee|psf
openssl|this product includes software developed by the openssl project|openssl
php|this product includes php software|php
beer|you think this stuff is worth it you can buy me a beer|beerware
evil|the software shall be used for good not evil|json
unauthorized|unauthorized copying of this file via any medium is strictly prohibited|proprietary
redistribute|this program is free software you can redistribute it and or modify it under the terms of the gnu general public license|gpl
redistribute|this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license|lgpl
redistribute|this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license|agpl
warranty|this library is distributed in the hope that it will be useful but without any warranty|lgpl
verbatim|everyone is permitted to copy and distribute verbatim or modified copies of this license document|wtfpl
invariant|with no invariant sections no front cover texts and no back cover texts|gfdl
contributor|each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license|apache
contributor|each contributor hereby grants you a world wide royalty free non exclusive license|mpl
contents|the contents of this file are subject to the mozilla public license|mpl
contents|the contents of this file are subject to the terms of the common development and distribution license|cddl
misrepresented|the origin of this software must not be misrepresented|zlib
substantial|the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software|mit
disclaims|the author disclaims all warranties with regard to this software|isc
retain|redistributions of source code must retain the above copyright notice|bsd
reproduce|redistributions in binary form must reproduce the above copyright notice|bsd
reserved|no modified version of the font software may use the reserved font name|ofl
dedicated|has dedicated the work to the public domain|cc0
dedicate|we dedicate any and all copyright interest in the software to the public domain|unlicense
production|make non production use of the licensed work|busl
service|you may not provide the software to third parties as a hosted or managed service|elastic
service|if you make the functionality of the program or a modified version available to third parties as a service|sspl
database|this database is made available under the open database license|odbl
sector|contains public sector information licensed under the open government licence|ogl
confidential|this (?:file|document|software) contains confidential and proprietary information|proprietary
rights|all rights reserved no part of this (?:[^ ]+ ){1,4}may be reproduced|proprietary
""".strip().splitlines()


def required(pattern: str) -> str:
    """Letters that every match of `pattern` among numbered words contains, to try it on fewer texts; may be empty."""
    fixed = re.sub(r"\(\?:[^()]*\)\?", "", pattern)
    return next((letters for part, letters in (("licen[sc]e", "licen"), (" under ", " under@")) if part in fixed), "")


def rules() -> list[tuple[str, str, str, str, int, float]]:
    """(keyword, required letters, regular expression, label, priority, sureness); a lower priority wins."""
    families = [line.split("|", 1) for line in FAMILIES]
    out = []
    for order, (phrase, sure) in enumerate(PHRASINGS):
        for place, (keyword, rest) in enumerate(families):
            name, label = rest.rsplit("|", 1)
            if phrase != "{name}" or keyword not in TOO_SHORT_ALONE:
                version = r"(?:,? (?:version|v) ?[0-9]+(?: [0-9]+)?)?"
                pattern = phrase.replace("{name}", name) + version
                out.append((keyword, required(pattern), pattern, label, order * len(families) + place, sure))
    for place, line in enumerate(SIGNATURES, len(PHRASINGS) * len(families)):
        keyword, rest = line.split("|", 1)
        pattern, label = rest.rsplit("|", 1)
        out.append((keyword, required(pattern), pattern, label, place, 0.9))
    return out
