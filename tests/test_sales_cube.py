"""Every row of the cube equals a count over its lines, and only combinations of the dimensions are multiplied."""

import random
from itertools import combinations

from sluice.plans.sales_cube import DIMENSIONS, sales_cube_of

COLUMNS = ("order_month string, category string, segment string, sales_channel string, customer_id bigint, order_id bigint, "
           "order_item_id bigint, quantity int, net_sales decimal(18,4), profit decimal(18,4)")


def _lines():
    """Made-up lines: 40 orders of 6 customers."""
    dice = random.Random(5)
    for order in range(40):
        customer, month, channel = dice.randrange(6), dice.choice(["2025-01", "2025-02", None]), dice.choice(["Web", "Store"])
        for line in range(dice.randrange(1, 5)):
            yield (month, dice.choice(["Books", "Toys", None]), ["Premium", None][customer % 2], channel, customer, order, 10 * order + line,
                   dice.randrange(1, 9), None, None)


def test_cube_equals_counts_over_the_lines(spark):
    lines = list(_lines())
    cube = sales_cube_of(spark.createDataFrame(lines, COLUMNS))
    want = {}
    for subset in (s for n in range(5) for s in combinations(range(4), n)):
        for line in lines:
            cell = ",".join(DIMENSIONS[i] for i in subset), *(line[i] if i in subset else None for i in range(4))
            orders, customers, units = want.setdefault(cell, (set(), set(), []))
            orders.add(line[5]), customers.add(line[4]), units.append(line[7])
    got = {tuple(r)[:5]: tuple(r)[5:8] for r in cube.collect()}
    assert got == {cell: (len(orders), len(customers), sum(units)) for cell, (orders, customers, units) in want.items()}


def test_cube_does_not_multiply_customers(spark):
    plan = sales_cube_of(spark.createDataFrame(list(_lines()), COLUMNS))._jdf.queryExecution().executedPlan().toString()
    expanded = [line for line in plan.split("\n") if "Expand" in line]
    assert expanded and not any("customer_id" in line for line in expanded)
