"""Synthetic HTML pages modelled on different kinds of site, each paired with its expected main text.

This is a held-out evaluation set for the extractor. Do not tune its training layouts or hints on these pages.
"""

from __future__ import annotations

A = "Bees find their way home by the angle of the sun, and they allow for its movement while they are out in the field."
B = "On cloudy days they read the pattern of polarised light instead, which a patch of open sky is enough to show."
C = "Keepers who move a hive by a few metres often find the foragers circling the old spot until the evening comes."
X = "We use cookies to improve your experience, and by continuing to browse you agree that we may store them."
COMMENT_TEXT = "Great piece, thank you. My grandfather kept bees for fifty years and always said that they could tell the time."
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "Topics", "About us", "Contact")
)
RELATED_LINKS = "".join(
    f'<li><a href="/{n}">Ten things that you never knew about garden number {n}</a></li>'
    for n in range(4)
)

HELD_OUT_PAGES = {
    "blog": (
        f"""<div id="page" class="site"><a class="skip-link screen-reader-text" href="#c">Skip to content</a>
        <header id="masthead"><p class="site-title"><a href=/>Hive notes</a></p><nav><ul>{NAV_LINKS}</ul></nav></header>
        <main id="primary"><article class="post-7 post tag-social category-advertising"><header class="entry-header">
        <h1 class="entry-title">How bees navigate</h1></header><div class="entry-content"><p>{A}</p><p>{B}</p>
        <div class="sharedaddy sd-sharing-enabled"><h3>Share this:</h3><ul>{NAV_LINKS}</ul></div></div>
        <footer class="entry-footer">Posted in <a href=/c>Insects</a></footer></article>
        <div id="comments" class="comments-area"><h2>2 thoughts</h2><ol><li><article class="comment-body"><p>{COMMENT_TEXT}</p>
        </article></li></ol></div></main><aside id="secondary"><section class="widget"><p>{C}</p></section></aside>""",
        ["How bees navigate", A, B],
    ),
    "manual": (
        f"""<div class="related" role="navigation"><ul>{NAV_LINKS}</ul></div><div class="document"><div class="body"
        role="main"><section id="hive-api"><h1>Hive API</h1><p>{A}</p><section id="search"><h2>Search</h2><p>{B}</p>
        <div class="highlight"><pre><span class="c1"># find it</span>\nhive.find()</pre></div></section>
        <section id="form-validation"><h2>Form validation</h2><p>{C}</p></section></section></div></div>
        <div class="sphinxsidebar" role="navigation"><h3>Contents</h3><ul>{RELATED_LINKS}</ul></div>
        <div class="footer">&#169; The authors.</div>""",
        ["Hive API", A, "Search", B, "# find it hive.find()", "Form validation", C],
    ),
    "encyclopedia": (
        f"""<div id="content"><h1 id="firstHeading">Honey bee</h1><div id="bodyContent"><p>The <b>honey bee</b> is a
        <a href=/a>social</a> <a href=/b>flying insect</a>.<sup class="reference"><a href=#1>[1]</a></sup></p>
        <h2><span class="headline" id="Social_life">Social life</span></h2><p>{A}</p>
        <h2><span class="headline" id="In_popular_culture">In popular culture</span></h2><p>{C}</p></div></div>
        <div id="site-navigation"><h2>Navigation menu</h2><ul>{NAV_LINKS}</ul></div>
        <div id="footer"><ul><li>{X}</ul></div>""",
        [
            "Honey bee",
            "The honey bee is a social flying insect.[1]",
            "Social life",
            A,
            "In popular culture",
            C,
        ],
    ),
    "news": (
        f"""<div class="gdpr-wall"><p>{X}</p><a href=#>Accept</a></div><div class="SiteHeader"><ul>{NAV_LINKS}</ul></div>
        <div class="ArticlePage"><h1>Hives on the move</h1><div class="RichTextBody"><p>{A}</p>
        <div class="Advertisement-slot"><span>Story continues below</span></div><p>{B}</p>
        <div class="RelatedList"><ul>{RELATED_LINKS}</ul></div><p>{C}</p></div></div>
        <div class="newsletter-cta"><p>{X}</p><input></div><div class="SiteFooter"><ul>{NAV_LINKS}</ul></div>""",
        ["Hives on the move", A, B, C],
    ),
    "tables": (
        f"""<TABLE WIDTH=100%><TR><TD VALIGN=top><A HREF=a>Home</A><BR><A HREF=b>Links</A><BR><A HREF=c>Guestbook</A>
        <TD><H1>My bees</H1><P><FONT SIZE=2>{A}<P>{B}</FONT></TABLE><CENTER><A HREF=m>Mail me</A></CENTER>""",
        ["My bees", A, B],
    ),
    "recipe": (
        f"""<nav><ul>{NAV_LINKS}</ul></nav><main><h1>Honey cookies</h1><p>{A}</p><div class="cookie-ingredients">
        <h2>Ingredients</h2><ul><li>200 g flour<li>2 eggs<li>Honey</ul></div><div class="side-dishes">
        <h2>Serve with</h2><p>{C}</p></div><section class="reviews comments"><p>{COMMENT_TEXT}</p></section></main>""",
        [
            "Honey cookies",
            A,
            "Ingredients",
            "200 g flour",
            "2 eggs",
            "Honey",
            "Serve with",
            C,
        ],
    ),
    "utility classes": (
        f"""<div class="fixed top-0 flex"><ul class="flex gap-4">{NAV_LINKS}</ul></div><div class="mx-auto max-w-2xl">
        <h1 class="text-3xl font-bold">Field notes</h1><p class="margin-bottom-4">{A}</p>
        <p class="border-bottom pb-2">{B}</p></div><div class="mt-8 text-sm"><a href=/p>Privacy</a>
        <a href=/t>Terms</a></div>""",
        ["Field notes", A, B],
    ),
    "paper": (
        f"""<header><ul>{NAV_LINKS}</ul></header><article><h1>Homing in bees</h1><section id="results"><h2>Results</h2>
        <p>{A}</p><table><tr><th>Hive<th>Returns<tr><td>North<td>94%</table></section>
        <section id="immune-responses"><h2>3. Under stress</h2><p>{B}</p></section>
        <section id="informed-consent"><h2>Informed consent</h2><p>Not applicable.</p></section></article>
        <aside><h2>Cited by</h2><ul>{RELATED_LINKS}</ul></aside>""",
        [
            "Homing in bees",
            "Results",
            A,
            "Hive",
            "Returns",
            "North",
            "94%",
            "3. Under stress",
            B,
        ]
        + ["Informed consent", "Not applicable."],
    ),
    "components": (
        f"""<app-root><app-header><ul>{NAV_LINKS}</ul></app-header><app-story><h1>Swarm season</h1><p>{A}</p><p>{C}</p>
        <amp-ad><p>Save on honey jars this week only.</p></amp-ad></app-story><app-comments><p>{COMMENT_TEXT}</p></app-comments>
        <app-footer>{X}</app-footer></app-root>""",
        ["Swarm season", A, C],
    ),
    "letter": (
        f"<html><head><title>Letter</title></head><body><h2>Dear members</h2>{A}<br><br>{B}<p>Yours, the club</body>",
        ["Dear members", f"{A} {B}", "Yours, the club"],
    ),
    "poem": (
        f"""<nav><ul>{NAV_LINKS}</ul></nav><article><h1>Hive</h1><p>Gold in the comb</p><p>hum in the wall</p>
        <blockquote>summer, stored</blockquote></article><footer>{X}</footer>""",
        ["Hive", "Gold in the comb", "hum in the wall", "summer, stored"],
    ),
    "council": (
        f"""<div class="alert alert-info">{X}</div><div role="banner">Town council<ul>{NAV_LINKS}</ul></div>
        <ol class="breadcrumb">{NAV_LINKS}</ol><div id="main-content"><h1>Keeping bees</h1><p>{C}</p>
        <h2 id="legal-duties">Your duties</h2><dl><dt>Register</dt><dd>Within a month of buying a hive.</dd></dl>
        <p>Fill in the <a class="form-link" href=/f>registration form</a> and post it to us.</p></div>
        <div role="contentinfo">{X}</div>""",
        [
            "Keeping bees",
            C,
            "Your duties",
            "Register",
            "Within a month of buying a hive.",
        ]
        + ["Fill in the registration form and post it to us."],
    ),
    "foreign names": (
        f"""<div id="kopf"><ul>{NAV_LINKS}</ul></div><div id="inhalt"><h1>Bienen</h1><p>{A}</p><p>{B}</p><p>{C}</p></div>
        <div id="spalte"><h3>Mehr</h3><ul>{RELATED_LINKS}</ul></div><div id="fuss">Impressum und Kontakt</div>""",
        ["Bienen", A, B, C],
    ),
    "long thread": (
        f"""<ul class="menu">{NAV_LINKS}</ul><div class="entry"><h2>A short question</h2><p>{C}</p></div>
        <div id="responses">{f'<div class="reply"><b>Sam</b><p>{COMMENT_TEXT} {COMMENT_TEXT}</p></div>' * 8}</div>""",
        ["A short question", C],
    ),
}
