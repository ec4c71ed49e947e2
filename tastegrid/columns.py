"""Column name constants shared across modules."""

SIDES = ("user", "item")
OTHER_SIDE = {"user": "item", "item": "user"}

PAIR_COLUMNS = ["user_id", "item_id"]
RATING_COLUMNS = [*PAIR_COLUMNS, "rating"]
