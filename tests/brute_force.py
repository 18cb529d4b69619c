"""Single-machine reference implementations of the iterative algorithms, to check Spark results."""

from collections import Counter, defaultdict, deque


def depths(edges, seeds):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    depth_by_node = dict.fromkeys(seeds, 0)
    queue = deque(seeds)
    while queue:
        node = queue.popleft()
        for neighbor in adjacency[node] - depth_by_node.keys():
            depth_by_node[neighbor] = depth_by_node[node] + 1
            queue.append(neighbor)
    return depth_by_node


def connected_components(edges):
    components = {node: {node} for edge in edges for node in edge if node is not None}
    for src, dst in edges:
        if None not in (src, dst) and components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    rows = []
    for members in {
        id(component): component for component in components.values()
    }.values():
        component_id = min(members)
        rows += [(node, component_id, len(members)) for node in members]
    return rows


def page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_degree
        )
        new_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for src, dst in edges:
            new_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = new_scores
    return list(scores.items())


def elo(games):
    ratings, rows = defaultdict(lambda: 1500.0), []
    for game in sorted(games, key=lambda game: (game.game_date, game.game_id)):
        points = [side and side.pts for side in (game.home, game.away)]
        home = (game.league, game.home_team_id)
        away = (game.league, game.away_team_id)
        if None in points or points[0] == points[1] or home == away:
            continue
        expected = 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
        rows.append((game.game_id, game.league, ratings[home], ratings[away], expected))
        rating_delta = 20 * ((points[0] > points[1]) - expected)
        ratings[home] += rating_delta
        ratings[away] -= rating_delta
    return rows


def area_under_curve(labeled_scores):
    """Compute ROC AUC from (label, score) pairs, giving half credit for tied scores."""
    counts = Counter(map(tuple, labeled_scores))
    concordant_pairs = negatives = positives = 0
    for score in sorted({score for _, score in counts}):
        concordant_pairs += counts[True, score] * (negatives + counts[False, score] / 2)
        negatives += counts[False, score]
        positives += counts[True, score]
    return concordant_pairs / (negatives * positives)
