"""DataFrame -> DataFrame transforms.

No operator brings article or token rows to the driver.  A few fetch a bounded
handful of values to plan the next step: a score range, a page's record
numbers, the largest account id, the record-number ranges a merge touches.
"""
