"""Web pages with their main text marked, to learn page layout from.

The pages are made up. Each is put together from a container of main text and of
parts that pages have around and inside it. ``main`` on an element says that the
text below it is main text, ``main=no`` that it is not; the mark next above a text
counts. ``{long}``, ``{mid}``, ``{short}`` and ``{links}`` stand for running text, a
sentence, a few words and a list of links.
"""

LONG = (
    "The river had risen in the night, and by the morning it stood over the lower fields. "
    "Nobody in the village could remember such a spring, although the older people spoke of one like it. "
    "They carried the hay to the upper barn, counted the sheep twice, and waited for the rain to end."
)
ITEMS = ("<li>two eggs</li>", "<tr><td>Ann</td><td>12</td></tr>", "<li><a href=/d>A good book</a></li>")
MID = "She closed the gate behind her, and the dogs went quiet."
SHORT = "More about this"
LINKS = "<ul><li><a href=/a>Home</a></li><li><a href=/b>World</a></li><li><a href=/c>About us</a></li></ul>"

#: What stands around the main text.
AROUND = [
    "<nav>{links}</nav>",
    "<header><a href=/>{short}</a><p>{mid}</p></header>",
    "<div class=ad>{mid}</div>",
    "<div id=header class=site-header><h1>{short}</h1>{links}</div>",
    "<div class='menu navbar'>{links}</div>",
    "<div class='cookie-notice banner' role=dialog><p>{mid}</p><button>Accept</button></div>",
    "<nav class=breadcrumb><a href=/>Home</a> <a href=/x>{short}</a></nav>",
    "<form class=search><label>{short}</label><input></form>",
    "<div class='notice alert'><p>{mid}</p></div>",
    "<aside class=sidebar><h3>{short}</h3><p>{mid}</p>{links}</aside>",
    "<aside><p>{long}</p></aside>",
    "<div class='sidebar widget'><h3>{short}</h3><p>{long}</p></div>",
    "<div class='advertisement sponsored'><p>{mid}</p></div>",
    "<section id=comments class=comments><h3>{short}</h3><div class=comment><p>{long}</p></div><div class=comment><p>{mid}</p></div></section>",
    "<div id=comments class=comment-list><article class=comment><p>{long}</p></article><article class=comment><p>{mid}</p></article></div>",
    "<section class=newsletter><h2>{short}</h2><form><p>{mid}</p><button>Subscribe</button></form></section>",
    "<form><p>{mid}</p><label>{short}</label><button>Send</button></form>",
    "<div class='related promo'><h4>{short}</h4>{links}<p>{mid}</p></div>",
    "<div class='share social'><a href=/f>Share</a> <a href=/t>Post</a></div>",
    "<div class=pagination><a href=/2>Next</a></div>",
    "<footer><p>{mid}</p>{links}</footer>",
    "<footer>&copy; 2024 {mid}</footer>",
    "<div id=footer class='footer copyright'><p>&copy; {mid}</p></div>",
    "<div class='popup modal overlay'><p>{mid}</p></div>",
    "<section class='reviews responses'><h2>{short}</h2><p>{mid}</p><p>{long}</p></section>",
    "<div class=disclaimer><p>{mid}</p></div>",
]
#: What holds the main text.
CONTAINERS = [
    "<article main>{text}</article>",
    "<main main>{text}</main>",
    "<div id=content class=content main>{text}</div>",
    "<main main><article class=post>{text}</article></main>",
    "<div class=wrapper><div class='post-body entry' main>{text}</div></div>",
    "<article main><header><h1>{mid}</h1></header><section>{text}</section><section>{text}</section></article>",
    "<div class='story article-text' main>{text}</div>",
    "<div main>{text}</div>",
    "<div><div main>{text}</div></div>",
    "<div class=page><div class=row><div main>{text}</div></div></div>",
    "<div><div><section main>{text}</section></div></div>",
]
#: The main text itself, with parts in it that do not belong.
TEXTS = [
    "<h1>{mid}</h1><p>{long}</p><p>{mid}</p><p>{short}</p>",
    "<h1 class=title>{short}</h1><p>{long}</p><h2>{short}</h2><p>{long}</p><ul><li>{mid}</li><li>{short}</li></ul>",
    "<p>{long}</p><blockquote><p>{mid}</p></blockquote><aside main=no><h4>{short}</h4>{links}</aside><p>{long}</p>",
    "<h2>{mid}</h2><p>{long}</p><table><tr><td>{short}</td><td>{mid}</td></tr><tr><td>{short}</td><td>12</td></tr></table><p>{mid}</p>",
    "<p>{mid}</p><figure><figcaption>{short}</figcaption></figure><p>{long}</p><div main=no class='share social'><a href=/f>Share</a></div>",
    "{mid}<p>{long}</p><pre>{mid}</pre><ol><li>{mid}</li><li>{long}</li></ol><div>{mid}</div><dl><dt>{short}</dt><dd>{mid}</dd></dl>",
    "<div><p>{long}</p><p>{mid}</p></div><div main=no class='ad promo'><p>{mid}</p></div><div>{long}</div>",
    # Recipes, lists of results or links, short news and code.
    f"<h1>{{short}}</h1><ul>{ITEMS[0] * 9}</ul><p>{{long}}</p>",
    f"<ul>{ITEMS[0] * 7}</ul><p>{{mid}}</p>",
    f"<h1>{{short}}</h1><table>{ITEMS[1] * 8}</table><p>{{mid}}</p>",
    f"<h1>{{short}}</h1><p>{{mid}}</p><ul>{ITEMS[2] * 6}</ul>",
    "<p>{mid} <a href=/e>{mid}</a></p><p>Then <a href=/f>{short}</a> came.</p>",
    "<p>See <a href=/g>the report</a> of May.</p><p>{mid}</p>",
    "<h1>{short}</h1><p>{mid}</p><pre>{short}</pre><pre>f(1)</pre><p>{short}.</p>",
]


def labelled_pages(count: int = 572) -> list[str]:
    """``count`` pages; each part takes its turn in each place."""
    pages = []
    for number in range(count):
        parts = [AROUND[(number * step + step) % len(AROUND)] for step in (1, 3, 7, 11)]
        holder = CONTAINERS[number % len(CONTAINERS)].replace("{text}", TEXTS[number % len(TEXTS)])
        page = f"<body>{parts[0]}{parts[1]}{holder}{parts[2]}{parts[3]}</body>"
        if number % 13 == 0:
            page = f"<body main>{TEXTS[number % len(TEXTS)]}</body>"
        pages.append(page.format(long=LONG, mid=MID, short=SHORT, links=LINKS))
    return pages
