"""Find the minimum-cost path through an edit lattice using bidirectional Dijkstra search.

A node is a (layer, state) pair. Each step connects a state to one in the same or the next layer.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

Node = tuple[int, int]


class Step(NamedTuple):
    """An edge from state ``source`` to ``target`` that moves forward ``advance`` layers (0 or 1).

    Steps within a layer must have a positive cost. Ties between equal-cost paths are broken by the
    lowest ``audit`` at the first step where they differ.
    """

    audit: str | int
    cost: int
    source: int
    target: int
    advance: int = 1


Neighbours = Callable[[Node], Iterator[tuple[Step, Node]]]


class _Frontier:
    """Search state for one direction: the lowest known cost per node and a priority queue."""

    def __init__(self, origin: Node, neighbours: Neighbours):
        self.costs = {origin: 0}
        self._heap = [(0, origin)]
        self._neighbours = neighbours

    @property
    def radius(self) -> float:
        """The lowest queued cost. All nodes that cost less than this are settled."""
        return self._heap[0][0] if self._heap else math.inf

    def settle_next(self) -> Iterator[Node]:
        """Settle the lowest-cost queued node, relax its edges and yield the improved neighbours."""
        cost, node = heapq.heappop(self._heap)
        if cost == self.costs[node]:
            for step, neighbour in self._neighbours(node):
                if cost + step.cost < self.costs.get(neighbour, math.inf):
                    self.costs[neighbour] = cost + step.cost
                    heapq.heappush(self._heap, (cost + step.cost, neighbour))
                    yield neighbour


class Lattice:
    """A graph defined by each layer's outgoing steps. Paths end in an extra, empty final layer."""

    def __init__(self, layers: Sequence[Sequence[Step]]):
        self._layers = [*layers, ()]

    def _after(self, node: Node) -> Iterator[tuple[Step, Node]]:
        layer, state = node
        for step in self._layers[layer]:
            if step.source == state:
                yield step, (layer + step.advance, step.target)

    def _before(self, node: Node) -> Iterator[tuple[Step, Node]]:
        layer, state = node
        for advance in range(min(layer, 1) + 1):
            for step in self._layers[layer - advance]:
                if step.target == state and step.advance == advance:
                    yield step, (layer - advance, step.source)

    def cheapest_path(self, source: int, target: int) -> list[Step] | None:
        """Return the minimum-cost path from ``source`` to ``target``, or None if there is none.

        ``source`` is a state in the first layer and ``target`` is a state in the final layer.
        """
        origin = (0, source)
        goal = (len(self._layers) - 1, target)
        forward = _Frontier(origin, self._after)
        reverse = _Frontier(goal, self._before)

        def get_cost_via(node: Node) -> float:
            return forward.costs.get(node, math.inf) + reverse.costs.get(node, math.inf)

        # Continue on equality so that every node on every optimal path is settled by either side.
        best_cost = get_cost_via(origin)
        while (
            lower_bound := forward.radius + reverse.radius
        ) <= best_cost and lower_bound < math.inf:
            frontier = forward if forward.radius <= reverse.radius else reverse
            best_cost = min([best_cost, *map(get_cost_via, frontier.settle_next())])
        if best_cost == math.inf:
            return None

        # Propagate the remaining cost from all optimal meeting nodes back through the forward side.
        cost_to_goal = dict(reverse.costs)
        stack = [node for node in forward.costs if get_cost_via(node) == best_cost]
        while stack:
            node = stack.pop()
            for step, predecessor in self._before(node):
                remaining_cost = cost_to_goal[node] + step.cost
                if (
                    forward.costs.get(predecessor) == best_cost - remaining_cost
                    and cost_to_goal.get(predecessor) != remaining_cost
                ):
                    cost_to_goal[predecessor] = remaining_cost
                    stack.append(predecessor)

        path, node = [], origin
        while node != goal:
            remaining_cost, edges = cost_to_goal[node], self._after(node)
            step, node = min(
                edge
                for edge in edges
                if cost_to_goal.get(edge[1]) == remaining_cost - edge[0].cost
            )
            path.append(step)
        return path
