"""Very long or broken texts are read in one pass, with the results of the plain patterns."""

from __future__ import annotations

import random
import re
import time

from relata.llm.page_text import main_text

PLAIN = {0: re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
         1: re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")}


def test_quotes_in_tags_hide_no_text():
    page = "<p title=it's>It's <b title='a > b' data-x=\"<i>\">bold</b> and isn't</p><p class=\"open>Next</p>"
    assert main_text(page, set(), set(), set()) == "It's bold and isn't\nNext"
