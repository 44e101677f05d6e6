"""Small web pages whose main text is marked, to learn extraction weights from.

The pages are made up. Each is a list of pieces in page order; a piece in
``Main`` belongs to the article, any other to what surrounds it.
"""

from __future__ import annotations


class Main(str):
    """A piece of a page that belongs to its main text."""


PAGES: list[list[str]] = [
    [
        "<body><header class='site-header'><a href='/'>Harbour Daily</a> <p>News since 1903</p></header>",
        "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>Ports</a></li><li><a href='/c'>Weather and tides</a></li></ul></nav>",
        "<div class='ad'>Buy two nets and get a third one free this week only.</div>",
        Main("<article><h1>New pier opens</h1><p>The harbour town opened its new pier on Monday after two years of work.</p>"),
        Main("<p>Boats from <a href='/x'>three islands</a> arrived early, and the mayor thanked the builders.</p><p>It rained.</p>"),
        "<div class='advert'>Cheap anchors, best prices in town.</div>",
        Main("<p>A ferry will run every hour from next week.</p></article>"),
        "<aside><h3>Related</h3><a href='/1'>Old pier closes</a> <a href='/2'>Storm warning for the north</a></aside>",
        "<section id='comments'><h3>Comments</h3><p>Great news, I will be there with my family on Sunday.</p></section>",
        "<p>Follow us on the radio every morning, and on paper every Friday.</p>",
        "<footer>&copy; Harbour Daily. All rights reserved. Contact us.</footer></body>",
    ],
    [
        "<div id='cookie-notice'>We use cookies to make this site better. <button>Accept</button></div>",
        "<div class='menu'><a href='/r'>Recipes</a> | <a href='/t'>Tips</a> | <a href='/s'>Shop</a></div>",
        Main("<div class='post-content'><h2>Bread without kneading</h2><p>Mix flour, water, salt and a little yeast in a large bowl.</p>"),
        Main("<ul><li>Wait for twelve hours.</li><li>Fold the dough twice.</li></ul><blockquote>Patience is the best baker.</blockquote></div>"),
        "<form action='/n'><label>Your email</label><input name='e'><p>Subscribe to our weekly letter and never miss a recipe.</p></form>",
        "<div class='sidebar'><p>About me: I bake, write and travel through the valley.</p><a href='/m'>More</a></div>",
        "<div class='footer'><a href='/i'>Imprint</a> <a href='/p'>Privacy</a></div>",
    ],
    [
        "<table><tr><td><a href='/1'>Index</a></td><td><a href='/2'>Next chapter</a></td><td><a href='/3'>Search the archive</a></td></tr></table>",
        Main("<h1>The old mill</h1><p>Long ago a mill stood by the river, and its wheel turned day and night.</p>"),
        Main("<p>The miller had a <a href='/cat'>cat</a> that could count to nine.</p><p>Nobody knew who had taught it.</p>"),
        "<p><a href='/1'>Index</a> <a href='/2'>Next chapter</a> <a href='/4'>Print this page</a></p>",
        "<div class='share'>Tell your friends about this story</div>",
    ],
    [
        "<nav class='breadcrumb'><a href='/'>Start</a> &gt; <a href='/g'>Garden</a></nav>",
        Main("<main><article><header><h1>Planting in spring</h1><p>By our gardener</p></header>"),
        Main("<p>Dig the bed when the soil is dry enough to crumble.</p><h2>Tools</h2><ol><li>A spade</li><li>A rake</li></ol>"),
        Main("<p>Read <a href='/s'>our guide to seeds</a> before you buy any.</p></article>"),
        "<div class='comment-list'><div class='comment'><p>My beans froze last year, so be careful with the date.</p></div></div></main>",
        "<footer><p>Garden Friends, 12 Mill Lane. Open from nine to five.</p></footer>",
    ],
    [
        "<div class='topbar'><a href='/in'>Sign in</a> <a href='/new'>Register</a></div><div id='header'><h2>City Runners Forum</h2></div>",
        "<div class='breadcrumbs'><a href='/'>Forum</a> / <a href='/k'>Knees</a></div>",
        Main("<div class='story-body no-sidebar'><h1>Running after forty</h1><p>Start with ten minutes every second day, and walk when you are out of breath.</p>"),
        Main("<table><tr><th>Week</th><td>Minutes</td></tr><tr><th>1</th><td>10</td></tr></table><pre>walk, run, walk</pre>"),
        "<div class='newsletter-box'>One letter a week, no nonsense. Sign up below.</div>",
        Main("<p>After a month, add a <em>slow</em> long run on Sundays.</p><p>Drink enough.</p></div>"),
        "<article class='comment' id='comment-7'><p>I began at fifty and ran my first race last spring, so never give up.</p></article>",
        "<article class='comment' id='comment-8'><p>Which shoes do you recommend for wide feet and wet grass?</p></article>",
        "<div class='related-posts'><h4>More</h4><a href='/z'>Stretching for beginners</a></div><div id='colophon'>City Runners 2019</div>",
    ],
    [
        "<header><h1><a href='/'>The Valley Post</a></h1><form role='search'><input><label>Search the archive</label></form></header>",
        Main("<main class='has-sidebar'><article class='post category-social comments-open'><h1>Bridge reopened</h1><p>The old stone bridge carries carts again.</p>"),
        "<aside class='promo'>Read three months for the price of one.</aside>",
        Main("<p>Masons replaced forty stones and cleaned the arches.</p><figure><img src='b'><figcaption>The bridge in May</figcaption></figure></article>"),
        "</main><aside class='sidebar'><h3>Most read</h3><ol><li><a href='/1'>Fair cancelled</a></li><li><a href='/2'>New baker in town</a></li></ol></aside>",
        "<div class='disqus'><p>My grandfather built that wall, and it still stands.</p></div><footer><p>Printed on paper from the valley.</p></footer>",
    ],
]
