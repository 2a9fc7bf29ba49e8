"""Hand-written synthetic HTML pages and their expected main text, distinct from the extractor's training data."""

FIRST_PARAGRAPH = "The river rose by two metres overnight, and the lower town was cleared before dawn, officials said."
SECOND_PARAGRAPH = "Volunteers filled sandbags until noon. Nobody was hurt, although several cellars are still under water."
THIRD_PARAGRAPH = "The weather service expects the level to fall by Friday, provided that the snow on the hills melts slowly."
TITLE = "River floods the lower town"
ARTICLE_HTML = (
    f"<p>{FIRST_PARAGRAPH}</p>\n<p>{SECOND_PARAGRAPH}</p>\n<p>{THIRD_PARAGRAPH}</p>"
)
ARTICLE_LINES = [TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]

NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "Local news", "Sport", "About us")
)
READER_COMMENT = (
    "I have lived here for forty years, and they say the same every spring. When will they build the dam? "
    * 3
)
COOKIE_NOTICE = "We use cookies to improve this site, to measure its audience and to show you offers that may interest you."

CHAPTER_TITLES = [
    "Legal status",
    "Related work",
    "River navigation",
    "Search and rescue",
    "Popular myths",
    "Outlook",
]
GLOSSARY = f"<dl>{f'<dt>Gauge</dt><dd><p>{THIRD_PARAGRAPH}</p></dd>' * 6}</dl>"


def make_chapter(title: str) -> str:
    anchor = title.lower().replace(" ", "-")
    return f'<section id="{anchor}"><h2>{title}</h2><p>{FIRST_PARAGRAPH}</p>{GLOSSARY}</section>'


PAGES = {
    "a manual whose ids repeat its titles": (
        f"""<div role="navigation"><ul>{NAV_LINKS}</ul></div><div role="main"><section><h1>{TITLE}</h1>{ARTICLE_HTML}
        {''.join(map(make_chapter, CHAPTER_TITLES))}</section><section id="reader-comments"><h2>Reader comments</h2>
        <p>{READER_COMMENT}</p></section><section id="newsletter"><h2>Newsletter</h2><p>{COOKIE_NOTICE}</p></section></div>""",
        [
            *ARTICLE_LINES,
            *(
                block
                for title in CHAPTER_TITLES
                for block in [title, FIRST_PARAGRAPH, *["Gauge", THIRD_PARAGRAPH] * 6]
            ),
        ],
    ),
    "semantic": (
        f"""<header><h1><a href="/">The Courier</a></h1><nav><ul>{NAV_LINKS}</ul></nav></header>
        <div class="cookie-banner"><p>{COOKIE_NOTICE}</p><button>Accept</button></div>
        <main><article><header><h1>{TITLE}</h1></header>{ARTICLE_HTML}</article>
        <section id="comments"><h2>3 comments</h2>{f'<article><b>Reader</b><p>{READER_COMMENT}</p></article>' * 3}</section>
        </main><aside><h2>About us</h2><p>{READER_COMMENT}</p></aside><footer><p>&copy; The Courier</p></footer>""",
        ARTICLE_LINES,
    ),
    "telling words in addresses and titles": (
        f"""<nav><ul>{NAV_LINKS}</ul></nav><article><h1>{TITLE}</h1>{ARTICLE_HTML}<p>See the
        <a href="/maps?id=popular">flood map</a> and the <abbr title="a hidden stream, display: none">old
        brook</abbr> before you set out.</p><p data-note="not hidden at all">{FIRST_PARAGRAPH}</p></article>""",
        [
            *ARTICLE_LINES,
            "See the flood map and the old brook before you set out.",
            FIRST_PARAGRAPH,
        ],
    ),
    "topics and styles as classes": (
        f"""<nav><ul>{NAV_LINKS}</ul></nav><article class="post category-reviews tag-social-media"><h1>{TITLE}</h1>
        <div class="overflow-hidden">{ARTICLE_HTML}</div><p class="print:hidden">{FIRST_PARAGRAPH}</p></article>
        <section id="comments">{f'<div class="comment"><p>{READER_COMMENT}</p></div>' * 9}</section>""",
        [*ARTICLE_LINES, FIRST_PARAGRAPH],
    ),
    "anchored headings and highlighted code": (
        f"""<nav><ul>{NAV_LINKS}</ul></nav><article><h1>{TITLE}</h1>{ARTICLE_HTML}<h2 id="legal-questions">Legal questions</h2>
        <p>{FIRST_PARAGRAPH}</p><h2><span id="Related_floods">Related floods</span></h2><p>{SECOND_PARAGRAPH}</p>
        <pre><code>level = 2 <span class="token comment"># metres above the mean</span></code></pre></article>""",
        [
            *ARTICLE_LINES,
            "Legal questions",
            FIRST_PARAGRAPH,
            "Related floods",
            SECOND_PARAGRAPH,
            "level = 2 # metres above the mean",
        ],
    ),
    "classes that name the neighbours": (
        f"""<nav><ul>{NAV_LINKS}</ul></nav><article class="commentary has-comments no-ads"><h1>{TITLE}</h1>
        <div class="content with-sidebar">{ARTICLE_HTML}</div></article><div id="comments">{f'<p>{READER_COMMENT}</p>' * 9}</div>""",
        ARTICLE_LINES,
    ),
    "labelled boxes and embedded services": (
        f"""<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><div aria-label="Advertisement">{COOKIE_NOTICE}</div><p>{SECOND_PARAGRAPH}</p>
        <div data-ad-slot="3">{COOKIE_NOTICE}</div><ins class="adsbygoogle">{COOKIE_NOTICE}</ins><p>{THIRD_PARAGRAPH}</p>
        <div class="x1" data-testid="comments"><p>{READER_COMMENT}</p></div><div id="disqus_thread"><p>{READER_COMMENT}</p></div>
        </article>""",
        ARTICLE_LINES,
    ),
    "an article in two boxes": (
        f"""<nav><ul>{NAV_LINKS}</ul></nav><div class="story"><h1>{TITLE}</h1>{ARTICLE_HTML}</div><aside><p>{READER_COMMENT}</p></aside>
        <div class="story"><p>{THIRD_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></div><footer>The Courier</footer>""",
        [*ARTICLE_LINES, THIRD_PARAGRAPH, FIRST_PARAGRAPH],
    ),
    "short chapters and nameless remarks": (
        f"""<nav><ul>{NAV_LINKS}</ul></nav><article><h1>{TITLE}</h1>
        {f'<section><h2 class="section-header">Update</h2><p>{SECOND_PARAGRAPH}</p></section>' * 5}</article>
        <section><h3>Your views</h3><p>{FIRST_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></section><footer>The Courier</footer>""",
        [TITLE, *["Update", SECOND_PARAGRAPH] * 5],
    ),
    "named boxes": (
        f"""<div id="page" class="layout has-sidebar"><div id="topNav"><ul>{NAV_LINKS}</ul></div>
        <div class="entry"><h2>{TITLE}</h2><div class="entry-content"><p>{FIRST_PARAGRAPH}</p>
        <div class="adslot">Cheap flights to the sun, this week only. Book now and save a third.</div>
        <p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p><div class="sharebar"><a href="#">Share</a> <a href="#">Print</a></div></div></div>
        <div class="commentlist">{f'<div class="c"><div class="text"><p>{READER_COMMENT}</p></div></div>' * 4}</div>
        <div class="sidebar"><ul>{NAV_LINKS}</ul></div><div class="pagefooter">All rights reserved.</div></div>""",
        ARTICLE_LINES,
    ),
    "generated names": (
        f"""<div class="a1"><ul>{NAV_LINKS}</ul></div><div class="q7"><div class="zz"><h1>{TITLE}</h1>{ARTICLE_HTML}</div>
        <div class="k2"><h3>Most read</h3><ul>{NAV_LINKS}</ul></div>
        <div class="m4">{f'<div class="u"><a href="/u">reader7</a><p>{READER_COMMENT}</p><a href="#">Reply</a></div>' * 3}</div>
        </div><div class="y9">&copy; 2024 The Courier. <a href="/p">Privacy</a></div>""",
        ARTICLE_LINES,
    ),
    "table layout": (
        f"""<TABLE><TR><TD><A HREF=/>Home</A><BR><A HREF=/n>News</A><BR><A HREF=/g>Guest book</A>
        <TD><H1>{TITLE}</H1><FONT size=2>{FIRST_PARAGRAPH}<BR><BR>{SECOND_PARAGRAPH}<P>{THIRD_PARAGRAPH}</FONT></TABLE>
        <CENTER><A HREF=/top>Back to top</A> | <A HREF=/m>Mail</A></CENTER>""",
        ARTICLE_LINES,
    ),
    "a form around everything": (
        f"""<form id="page"><input type="hidden"><div class="menu"><ul>{NAV_LINKS}</ul></div>
        <div id="content"><h1>{TITLE}</h1>{ARTICLE_HTML}</div><div class="footer">Last changed in May.</div></form>""",
        ARTICLE_LINES,
    ),
    "furniture inside the article": (
        f"""<article><nav>{NAV_LINKS}</nav><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><aside><p>{READER_COMMENT}</p></aside><p>{SECOND_PARAGRAPH}</p>
        <form><p>Get our letter every morning, free of charge.</p><label>Address</label><input></form>
        <p hidden>{COOKIE_NOTICE}</p><p>{THIRD_PARAGRAPH}</p><div class="comments"><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div>
        <footer>Filed under <a href="/w">weather</a></footer></article>""",
        ARTICLE_LINES,
    ),
    "lists, tables and code": (
        f"""<nav><ul>{NAV_LINKS}</ul></nav><main><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><h2>What to pack</h2>
        <ul><li>Boots<li>A torch</ul><table><tr><th>Day<th>Level<tr><td>Monday<td>4.1 m</table>
        <blockquote>Stay upstairs.</blockquote><pre>level =  4.1\n<span class="comment"># metres</span></pre>
        <p>See the <a href="/map">map of closed roads</a>.</p><p>Ok.</p></main><footer>The Courier</footer>""",
        [
            TITLE,
            FIRST_PARAGRAPH,
            "What to pack",
            "Boots",
            "A torch",
            "Day",
            "Level",
            "Monday",
            "4.1 m",
            "Stay upstairs.",
        ]
        + ["level = 4.1 # metres", "See the map of closed roads.", "Ok."],
    ),
    "references and broken markup": (
        f"""<title>No</title><script>var end = "</p></article>";</script><!-- <p>Not this.</p> -->
        <nav><ul>{NAV_LINKS}</ul></nav><article><h1>Fish &amp; chips&nbsp;&#8211; a  history</h1>
        <p title="a > b"><b>If 1 < 2, caf&eacute; un<i>believ</i>able\n\t&lt;p&gt; &amp;amp; &#x1F642;<br><p>{FIRST_PARAGRAPH}
        <style>p {{ margin: 0 }}</style></article><footer>&copy; The Courier""",
        [
            "Fish & chips – a history",
            "If 1 < 2, café unbelievable <p> &amp; 🙂",
            FIRST_PARAGRAPH,
        ],
    ),
    "a tiny article": (
        f"""<nav><ul>{NAV_LINKS}</ul></nav><div class="ad">{COOKIE_NOTICE}</div><article><h1>Closed</h1><p>Closed</p></article>
        <footer>{READER_COMMENT}</footer>""",
        ["Closed", "Closed"],
    ),
    "no article": (
        f"<nav><ul>{NAV_LINKS}</ul></nav><div class='ad'>{COOKIE_NOTICE}</div><footer>The Courier</footer>",
        [],
    ),
    "no markup": (FIRST_PARAGRAPH, [FIRST_PARAGRAPH]),
    "one paragraph": (
        "<html><body><p>Hello, world.</p></body></html>",
        ["Hello, world."],
    ),
}
