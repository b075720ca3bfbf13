"""A small table of labelled URLs, all made up, that the URL model learns from.

Unwanted pages sell gambling, pills, loans, adult material, fake goods and
links, or only serve advertisements.  Wanted ones include names that look alike.
"""

BLOCKED = """
https://www.lucky-casino.test/slots/free-spins
https://royal-casino-club.test/bonus/welcome
https://casinowinner.test/
https://m.casino-jackpot.test/en/12
https://best-online-casino.test/fr/poker
https://bets-today.test/football/odds
https://www.sportsbets24.test/live/odds
https://free-bets-now.test/de/7
https://bets.winbig.test/bonus
https://pokerstarsclub.test/tables/free-spins
https://slot-machine-wins.test/jackpot
https://jackpot-city.test/promo/bonus-code
https://cheap-meds.test/buy/viagra-online
https://pills-online.test/order/cialis
https://www.cheap-pills-shop.test/en/101
https://diet-pills.test/buy-now
https://discount-pharmacy-rx.test/buy/no-prescription
https://viagra-direct.test/
https://adult-videos.test/watch/hot
https://www.adult-cams.test/live
https://free-adult-chat.test/es/31
https://xxx-tube.test/watch/porn
https://porn-clips.test/free
https://sexy-singles.test/dating/hot
https://hot-cams.test/xxx/live
https://ads.clickserver.test/banner/728x90
https://ads-network.test/track/click
https://adserver7.test/banner?id=3
https://track-ads.test/pixel.gif
https://popup-ads.test/redirect/click
https://clicktracker.test/affiliate/redirect
https://banner-exchange.test/click/affiliate
https://spam-links.test/
https://www.seo-spam.test/buy/backlinks
https://spamfarm.test/page/4
https://link-farm.test/cheap/backlinks
https://buy-backlinks.test/order
https://payday-loans.test/apply/instant-cash
https://instant-cash-loans.test/bad-credit
https://fast-payday.test/de/loan/no-credit-check
https://replica-watches.test/buy/cheap-rolex
https://fake-handbags.test/cheap/outlet
https://free-iphone-winner.test/claim/prize
https://you-won.test/claim-prize/gift-card
https://get-rich-quick.test/make-money-fast
https://crypto-doubler.test/make-money-fast
https://warez-cracks.test/download/keygen
https://free-keygen.test/download/crack
https://hello.mypages.test/casino/free-spins
https://blog.sunny.test/buy/viagra-online
https://www.greenhill.test/xxx/watch
https://forum.riverside.test/payday-loans/apply
"""

ALLOWED = """
https://www.city-library.test/catalogue/new-books
https://blog.gardenhouse.test/en/12
https://news.harbour.test/2021/05/election-results
https://www.university-press.test/journals/history
https://docs.softwareproject.test/guide/install
https://museum.test/es/exhibitions
https://weather.test/forecast/week
https://www.cooking-at-home.test/recipes/bread
https://m.localnews.test/fr/7
https://forum.woodworking.test/threads/oak-table
https://physics.test/lectures/thermodynamics
https://adsorption-lab.test/papers/charcoal
https://www.roads-and-bridges.test/maps
https://betsy-sews.test/patterns/quilt
https://alphabets.test/greek/letters
https://school.test/teachers/timetable
https://health-service.test/advice/colds
https://www.hospital.test/patients/visiting-hours
https://spillsafe.test/chemistry/handling
https://downloads.openmaps.test/data/rivers
https://adulteducation.test/courses/evening-classes
https://www.cassini-mission.test/images/saturn
https://train-times.test/de/stations
https://parliament.test/debates/2019/march
https://astronomy.test/en/453
https://blog.tinystories.test/de/54
https://www.birdwatching.test/en/334/
https://theatre.test/fr/176/
https://m.orchestra.test/concerts/spring
https://football-history.test/clubs/1900
https://www.bakery.test/bread?page=2
https://encyclopedia.test/wiki/Volcano
https://encyclopedia.test/wiki/Medicine
https://question-board.test/questions/4411/how-to-sort-a-list
https://trees.test/es/41
https://blog.northern-lights.test/es/533/
https://www.thornton.test/en/91
https://stations.test/fr/30
https://lighthouse.test/de/192.html
https://www.motherland.test/en/77
https://weaving.test/fr/510/
https://blog.hiking.test/es/22
https://translation.test/en/785.html
https://nations.test/en/323.html
https://www.painting.test/de/571
https://reading-room.test/en/8
https://archive.test/letters/1871/04
https://farmers-market.test/opening-hours
https://www.linkedarchives.test/records/census
https://cashew-growers.test/harvest
https://watchmakers.test/history/clocks
https://gift-of-reading.test/volunteer
"""


def labelled_urls() -> list[tuple[str, bool]]:
    """Every URL with whether it should be blocked."""
    return [(url, blocked) for urls, blocked in ((BLOCKED, True), (ALLOWED, False)) for url in urls.split()]
