from headway.llm.licenses import RULES, SENTENCES, scan_licenses
from small_corpus import SCHEMA, corpus


def test_sentences_and_rules(spark):
    apache = ("Heading\nLicensed under the Apache License, Version 2.0 (the \"License\"); you may not use\n"
              "  this file except in compliance with the License. " + SENTENCES[8].capitalize() + ".")
    values = ["Some text.\nReleased under the MIT License.\nMore text.", apache, "A licence is needed. Permission denied.", None, "",
              f"{SENTENCES[4]}. {SENTENCES[3]}.", f"{SENTENCES[3]}. released under the MIT license. {SENTENCES[4]}.",
              "This work is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0."]
    got = {r.doc_id // 3: (r.sentences, r.licenses) for r in scan_licenses(corpus(spark, values)).collect()}
    assert got == {0: ([1], ["MIT"]), 1: ([6, 7, 8], ["Apache-2.0"]), 2: ([], []), 3: ([], []), 4: ([], []), 5: ([4, 3], []),
                   6: ([3, 1, 4], ["MIT"]), 7: ([9, 12], ["CC-BY-NC-4.0", "GPL-3.0"])}
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


MIT = """MIT License

Copyright (c) 2019 Some Holder
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
APACHE = """# Copyright 2019 Some Holder
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
GPL = """    This program is free software%s you can redistribute it and/or modify
    it under the terms of the GNU %sGeneral Public License as published by
    the Free Software Foundation%s either version %s of the License, or
    (at your option) any later version.
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
BSD = """Copyright (c) 2019, Some Holder
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
ADVERTISING = """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
   This product includes software developed by Some Holder.
"""
ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""


def test_original_notices_wrapped_over_lines(spark):
    cases = [(MIT, ["MIT"]), (" ".join(MIT.split()), ["MIT"]), (APACHE, ["Apache-2.0"]), (MPL, ["MPL-2.0"]),
             (GPL % (":", "", ",", "3"), ["GPL-3.0-or-later"]), (GPL % (";", "", ";", "2"), ["GPL-2.0-or-later"]),
             (GPL % (";", "Lesser ", ";", "2.1"), ["LGPL-2.1-or-later"]), (GPL % (":", "Affero ", ",", "3"), ["AGPL-3.0-or-later"]),
             (BSD, ["BSD-2-Clause"]), (BSD + ENDORSEMENT, ["BSD-3-Clause"]), (BSD + ADVERTISING + ENDORSEMENT, ["BSD-4-Clause"]),
             (BSD + ENDORSEMENT + BSD, ["BSD-2-Clause", "BSD-3-Clause"]),
             ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
             ("It was never released under the MIT License. Nothing is licensed under the Apache License, Version 2.0 here.", [])]
    got = {r.doc_id // 3: r.licenses for r in scan_licenses(corpus(spark, [text for text, _ in cases])).collect()}
    assert got == {i: licenses for i, (_, licenses) in enumerate(cases)}


def test_rules_name_known_sentences():
    assert {n for _, numbers in RULES for n in numbers} == set(SENTENCES)
