"""License texts and notices as templates.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose wording that may be left
out.  ``<<var;match="…">>`` stands for wording that may be replaced: by one of
several texts (``one|another``), or by any text of limited length (``.{0,99}``).
"""

#: Short phrases that name a license, by label.
NOTICES = {
    "mit": "under the MIT license",
    "apache-2": "Apache License, Version 2",
    "cc-by-nc": "CC BY-NC",
}

#: Wording of licenses and of the notices that go with them, by label.
TEXTS = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;match="this software and associated documentation files|this software">> (the "Software"), to deal
        in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)
        <<endOptional>> shall be included in all copies or substantial portions of the Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
        TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        <<var;match=".{1,500}">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
        TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE.""",
    "isc": """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies.

        THE SOFTWARE IS PROVIDED "AS IS" AND <<var;match=".{1,200}">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
        <<var;match=".{1,200}">> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
        TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met:

        <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.

        <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution.

        <<beginOptional>><<beginOptional>>3.<<endOptional>> Neither the name of <<var;match=".{1,300}">> may be used to
        endorse or promote products derived from this software without specific prior written
        permission.<<endOptional>>

        THIS SOFTWARE IS PROVIDED BY <<var;match=".{1,300}">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES""",
    "apache-2": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use <<var;match=".{1,100}">> except
        in compliance with the License. You may obtain a copy of the License at <<var;match=".{1,100}">> Unless required
        by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "gpl-2": """
        GNU General Public License <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
        <<beginOptional>>; either<<endOptional>> <<var;match="version 2|v2">>""",
    "gpl-3": """
        GNU General Public License <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
        <<beginOptional>>, either<<endOptional>> <<var;match="version 3|v3">>""",
    "cc-by-nc": """
        Creative Commons Attribution-<<var;match="NonCommercial|Non-Commercial">> <<beginOptional>>International
        <<endOptional>> <<var;match="1.0|2.0|2.5|3.0|4.0">>""",
}
