"""Allow or block web addresses by rules, and carry blocks over to their aliases, with built-in functions only.

``addresses`` takes an address apart and finds the links that make aliases, ``rules`` finds the rule that fits
an address, and ``aliases`` groups the addresses that lead to the same page and decides for each.
"""
