"""A hand-made catalogue whose report answers are worked out by hand.

Four categories (one empty), seven books (two sharing a title, one with a
zero price, one with no category) and seven book-category pairs.
"""

from decimal import Decimal as D

from shelfwise.schemas import BOOK, BOOK_CATEGORY, CATEGORY

CATEGORIES = [(1, "Poetry", "https://shop.example/catalogue/category/all/poetry/index.html"),
              (2, "Travel", "https://shop.example/catalogue/category/all/travel/index.html"),
              (3, "Mystery", "https://shop.example/catalogue/category/all/mystery/index.html"),
              (4, "Empty Shelf", "https://shop.example/catalogue/category/all/empty/index.html")]

BOOKS = [
    (1, "u01", "Amber Road", "d1", D("10.00"), D("1.00"), "In stock (3 available)", 3, 0, 3),
    (2, "u02", "Blue Hour", "d2", D("9.00"), D("2.00"), "In stock (5 available)", 5, 1, 2),
    (3, "u03", "Cold Harbor", None, D("25.00"), D("2.50"), "In stock (2 available)", 2, 2, 4),
    (4, "u04", "Dune Walk", "d4", D("40.00"), D("0.00"), "Out of stock", 0, 0, 5),
    (5, "u05", "Dune Walk", "d5", D("15.00"), D("0.00"), "In stock (4 available)", 4, 3, None),
    (6, "u06", "Echo", "d6", D("0.00"), D("0.00"), "Out of stock", 0, 0, 1),
    (7, "u07", "Far Shelf", "d7", D("99.00"), D("0.00"), "In stock (1 available)", 1, 0, 1),
]

PAIRS = [(1, 1), (2, 1), (3, 1), (3, 2), (4, 2), (5, 3), (6, 3)]


def catalogue(spark):
    return (spark.createDataFrame(CATEGORIES, CATEGORY),
            spark.createDataFrame(BOOKS, BOOK),
            spark.createDataFrame(PAIRS, BOOK_CATEGORY))
