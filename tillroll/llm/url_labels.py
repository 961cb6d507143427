"""A small table of urls labelled by hand, to train the url classifier where no other labels are at hand.

The urls are made up after common kinds of pages. Blocked are those whose
pages hold little text worth learning from: gambling, adult and pharmacy spam,
pirated downloads, advertisements and trackers, link farms, and pages for
logging in, shopping and searching.
"""

from __future__ import annotations

ALLOWED = """
https://www.riverside-herald.example.com/news/2023/11/council-approves-new-library
https://www.riverside-herald.example.com/opinion/letters-to-the-editor
http://news.harbour-times.example.org/world/elections-results-explained
https://harbour-times.example.org/science/how-glaciers-move
https://daily-observer.example.net/culture/review-of-the-winter-play
https://blog.maple-kitchen.example.com/recipes/lentil-soup-with-lemon
http://maple-kitchen.example.com/recipes/rye-bread-for-beginners
https://www.wanderpath.example.org/travel/three-days-in-the-mountains
https://wanderpath.example.org/de/4127
https://encyclopedia.example.org/wiki/History_of_printing
https://encyclopedia.example.org/wiki/Photosynthesis
https://en.openlexicon.example.org/wiki/Comparative_linguistics
https://docs.sparrowdb.example.com/guide/getting-started.html
https://docs.sparrowdb.example.com/reference/functions/text.html
http://manual.tinyserver.example.net/en/configuration/logging
https://www.school-of-physics.example.org/courses/mechanics/lecture-4.html
https://physics.northern-university.example.org/research/publications/2021
https://library.northern-university.example.org/en/collections/maps
https://www.city-of-elmbrook.example.org/services/waste-collection
https://health.region-west.example.org/en/advice/common-cold
https://www.museum-of-clocks.example.net/exhibitions/pendulum
https://forum.gardeners.example.net/thread/when-to-prune-apple-trees
https://forum.gardeners.example.net/thread/slugs-in-the-vegetable-bed?page=2
https://answers.codingcircle.example.com/questions/5120/how-to-sort-a-list-by-two-keys
http://blog.thornfield.example.net/2022/07/notes-on-restoring-an-old-bicycle
https://thornfield.example.net/en/6031.html
https://m.lakeview-post.example.org/en/2210
https://www.lakeview-post.example.org/fr/318/
http://lakeview-post.example.org/en/7745#top
https://m.brightside.example.net/es/902
https://brightside.example.net/en/5563?utm_source=feed
http://www.brightside.example.net/de/1480/
https://stories.oldharbour.example.com/chapter-one-the-lighthouse
https://oldharbour.example.com/essays/on-patience
https://www.birdwatchers.example.org/species/common-swift
https://birdwatchers.example.org/reports/spring-migration-count
https://www.law-review.example.org/articles/privacy-and-public-records
https://economics-letters.example.net/issue/12/wages-and-trade
https://open-journal.example.org/article/view/3381
https://chess-club.example.org/lessons/rook-endings
""".split()

BLOCKED = """
https://www.lucky-jackpot-casino.example.com/slots/free-spins-bonus
http://casino-royal-bonus.example.net/register?ref=spin
https://bet-now-odds.example.com/live/betting
https://poker-bonus-cash.example.net/win-big
http://free-slots-jackpot.example.org/play/777
https://hot-singles-chat.example.net/xxx/cams
http://xxx-adult-videos.example.com/hot/video-388
https://adult-cams-live.example.org/join-free
http://sexy-dates-tonight.example.net/profiles/hot
https://cheap-pills-pharmacy.example.com/buy-viagra-online
http://online-pharmacy-discount.example.net/buy/pills-no-prescription
https://buy-cheap-meds.example.org/order/discount-pills
http://diet-pills-miracle.example.com/buy-now
https://free-movie-torrents.example.net/download/full-movie-hd
http://cracked-software-keys.example.com/download/crack-serial-keygen
https://torrent-download-free.example.org/torrent/album-mp3
http://free-mp3-download.example.net/download.php?id=991
https://warez-keygen.example.com/crack/photo-editor
https://ads.trackclick.example.com/click?campaign=88&adid=12
http://ad.banner-server.example.net/banner/728x90/serve
https://track.adclick-server.example.org/pixel.gif?uid=4
http://popunder-ads.example.com/redirect/offer
https://click.best-offers-online.example.net/redirect?offer=55
http://cheap-loans-fast-cash.example.com/apply-now
https://fast-cash-payday-loans.example.net/apply
http://replica-watches-outlet.example.com/cheap/buy-replica
https://cheap-designer-bags-outlet.example.org/buy/discount
http://seo-backlinks-cheap.example.net/buy-links/directory
https://link-directory-free.example.com/links/page-883
http://free-traffic-backlinks.example.org/submit-link
https://win-a-free-phone.example.com/prize/claim-now
http://claim-your-prize.example.net/winner/free-gift-card
https://free-gift-card-survey.example.org/claim
https://shop.greenbasket.example.com/cart/checkout
https://shop.woolcorner.example.net/cart?add=117
http://store.paperhouse.example.org/checkout/payment
https://accounts.mailroom.example.com/login?next=inbox
http://www.teamspace.example.net/user/login
https://teamspace.example.org/account/register
https://www.findall.example.com/search?q=shoes&sort=price
""".split()
