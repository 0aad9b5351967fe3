"""Filters that tell early which rows can have a partner in a join."""

import numpy as np

from hirelens.operators.membership import may_pass, passing_values


def test_values_that_differ_in_high_bits_only_are_told_apart(spark):
    """Numbers of rows like those of the text preparation: the file's above, the row's place in the file below."""
    values = (np.arange(200)[:, None] * 2**40 + np.arange(50)).ravel()
    wanted = np.concatenate([values[::51], [-1, 2**63 - 1, -(2**63)]])
    bits = passing_values(spark.createDataFrame([(int(x),) for x in wanted], "id long"), "id")
    assert may_pass(bits, wanted).all()
    assert set(values[may_pass(bits, values)]) == set(values[::51])
