"""Labelled training data for the default main-text classifier.

The pages are synthetic, based on common layouts, and labelled by hand. Each block is a tuple of
description, word count, linked word count, heading level, zone and label (True for main text).
"""

from feedmart.llm.html_blocks import Zone

FURNITURE, BESIDE, UNMARKED, ARTICLE = Zone

LAYOUTS = {
    "news story": (
        ("menu item", 1, 1, 0, FURNITURE, False),
        ("menu item", 2, 2, 0, FURNITURE, False),
        ("cookie notice", 42, 2, 0, FURNITURE, False),
        ("headline", 9, 0, 1, ARTICLE, True),
        ("lead", 31, 0, 0, ARTICLE, True),
        ("paragraph", 74, 4, 0, ARTICLE, True),
        ("advert between paragraphs", 22, 0, 0, FURNITURE, False),
        ("paragraph", 58, 0, 0, ARTICLE, True),
        ("pointer to another story", 9, 8, 0, ARTICLE, False),
        ("subheading", 2, 0, 2, ARTICLE, True),
        ("closing line", 5, 0, 0, ARTICLE, True),
        ("reader comment", 85, 0, 0, FURNITURE, False),
        ("reader comment", 37, 0, 0, FURNITURE, False),
        ("copyright line", 12, 0, 0, FURNITURE, False),
    ),
    "blog post": (
        ("motto", 7, 0, 0, BESIDE, False),
        ("title above the post", 5, 0, 1, BESIDE, True),
        ("paragraph", 120, 6, 0, ARTICLE, True),
        ("list item", 3, 0, 0, ARTICLE, True),
        ("list item", 1, 0, 0, ARTICLE, True),
        ("sentence around a link", 6, 4, 0, ARTICLE, True),
        ("paragraph full of sources", 40, 21, 0, ARTICLE, True),
        ("link to the next post", 4, 4, 0, ARTICLE, False),
        ("about the author", 48, 0, 0, BESIDE, False),
        ("heading of the comments", 2, 0, 3, FURNITURE, False),
        ("reader comment", 140, 0, 0, FURNITURE, False),
        ("reader comment", 4, 0, 0, FURNITURE, False),
        ("form label", 2, 0, 0, FURNITURE, False),
    ),
    "poem": (
        ("site name", 2, 0, 1, FURNITURE, False),
        ("title", 1, 0, 1, ARTICLE, True),
        ("verse", 4, 0, 0, ARTICLE, True),
        ("verse", 1, 0, 0, ARTICLE, True),
        ("verse", 6, 0, 0, ARTICLE, True),
        ("appeal for donations", 35, 0, 0, BESIDE, False),
        ("imprint", 60, 0, 0, FURNITURE, False),
    ),
    "manual page": (
        ("version warning", 18, 0, 0, BESIDE, False),
        ("title above the text", 3, 0, 1, BESIDE, True),
        ("table of contents", 2, 2, 0, ARTICLE, False),
        ("table of contents", 3, 3, 0, ARTICLE, False),
        ("paragraph", 26, 2, 0, ARTICLE, True),
        ("code sample", 8, 0, 0, ARTICLE, True),
        ("table cell", 1, 0, 0, ARTICLE, True),
        ("table cell", 2, 1, 0, ARTICLE, True),
        ("feedback question", 4, 0, 0, BESIDE, False),
        ("sidebar text", 29, 0, 0, FURNITURE, False),
    ),
    "recipe": (
        ("title above the text", 4, 0, 1, BESIDE, True),
        ("ingredient", 3, 0, 0, ARTICLE, True),
        ("step", 17, 0, 0, ARTICLE, True),
        ("print link", 1, 1, 0, ARTICLE, False),
        ("teaser heading", 3, 0, 2, BESIDE, False),
        ("teaser", 24, 5, 0, BESIDE, False),
        ("newsletter offer", 19, 0, 0, FURNITURE, False),
    ),
    "story laid out in tables": (
        ("row of links", 8, 7, 0, UNMARKED, False),
        ("date", 4, 0, 0, UNMARKED, False),
        ("row of links", 5, 5, 0, UNMARKED, False),
        ("headline", 8, 0, 1, UNMARKED, True),
        ("paragraph", 66, 0, 0, UNMARKED, True),
        ("short quotation", 6, 0, 0, UNMARKED, True),
        ("paragraph", 49, 3, 0, UNMARKED, True),
        ("closing line", 9, 0, 0, UNMARKED, True),
        ("teaser", 14, 9, 0, UNMARKED, False),
        ("teaser", 27, 15, 0, UNMARKED, False),
        ("copyright line", 9, 0, 0, UNMARKED, False),
    ),
    "essay in plain divisions": (
        ("greeting", 5, 0, 0, UNMARKED, False),
        ("menu item", 1, 1, 0, UNMARKED, False),
        ("menu item", 2, 2, 0, UNMARKED, False),
        ("title", 4, 0, 2, UNMARKED, True),
        ("paragraph", 95, 0, 0, UNMARKED, True),
        ("subheading", 3, 0, 3, UNMARKED, True),
        ("short paragraph", 11, 0, 0, UNMARKED, True),
        ("list item", 4, 0, 0, UNMARKED, True),
        ("paragraph", 38, 9, 0, UNMARKED, True),
        ("link to the top", 3, 3, 0, UNMARKED, False),
        ("last change", 6, 0, 0, UNMARKED, False),
        ("contact line", 7, 3, 0, UNMARKED, False),
    ),
    "announcement": (
        ("menu item", 1, 1, 0, FURNITURE, False),
        ("paragraph", 24, 0, 0, UNMARKED, True),
        ("row of links", 6, 4, 0, UNMARKED, False),
        ("paragraph", 33, 0, 0, UNMARKED, True),
        ("advert", 26, 0, 0, FURNITURE, False),
        ("row of links", 4, 4, 0, UNMARKED, False),
        ("address of the publisher", 13, 0, 0, UNMARKED, False),
    ),
    "short note": (
        ("row of links", 3, 3, 0, UNMARKED, False),
        ("title", 2, 0, 1, UNMARKED, True),
        ("sentence", 8, 0, 0, UNMARKED, True),
        ("sentence", 12, 0, 0, UNMARKED, True),
    ),
    "bare letter": (
        ("title", 3, 0, 1, UNMARKED, True),
        ("paragraph", 52, 0, 0, UNMARKED, True),
        ("signature", 2, 0, 0, UNMARKED, True),
    ),
    "bare sentence": (("sentence", 10, 0, 0, UNMARKED, True),),
    "directory of links": (
        ("introduction", 6, 0, 0, UNMARKED, False),
        ("entry", 5, 5, 0, UNMARKED, False),
        ("entry", 12, 6, 0, UNMARKED, False),
        ("category", 2, 0, 0, UNMARKED, False),
        ("entry", 9, 4, 0, UNMARKED, False),
        ("visitor counter", 4, 0, 0, UNMARKED, False),
    ),
}
