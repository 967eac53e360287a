"""An indexable skip list over the units of a text, such as its lines.

The lowest lane links every unit to the next one.  Each lane above keeps about a
quarter of the units below it.  A link knows how many units and how many code points
it passes, so a search that goes down from the top lane, adding up the links it takes,
reaches any unit in logarithmic time and knows where in the text it begins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fantasy_spark.llm.text_arrays import mix


@dataclass
class Lane:
    """Links of one lane, from the start of the text to its end."""

    units: np.ndarray
    points: np.ndarray
    #: Where each link begins in the lane below.
    below: np.ndarray


class SkipList:
    """Finds the code point at which a unit begins."""

    def __init__(self, lengths: np.ndarray):
        """``lengths`` are the code points of each unit."""
        places = np.arange(len(lengths))
        self.lanes = [Lane(np.ones(len(lengths), np.int64), lengths.astype(np.int64), places)]
        draw = mix(places.astype(np.uint64) + np.uint64(1))
        while len(places) > 4:
            # The start of the text stands in every lane; each other unit is drawn anew per lane.
            up = np.flatnonzero((draw & np.uint64(3) == 0) | (places == 0))
            low = self.lanes[-1]
            self.lanes.append(Lane(np.add.reduceat(low.units, up), np.add.reduceat(low.points, up), up))
            places, draw = places[up], draw[up] >> np.uint64(2)

    def point(self, rank: int) -> int:
        """The code points before unit ``rank``, counted from 0; the number of units leads to the end."""
        passed = points = at = 0
        for lane in reversed(self.lanes):
            while at < len(lane.units) and passed + lane.units[at] <= rank:
                passed += int(lane.units[at])
                points += int(lane.points[at])
                at += 1
            if passed == rank:
                break
            at = int(lane.below[at])
        return points
