import numpy as np

from emberlake.llm.lm_scoring import CLASSES, Network, score_fluency, train_language_model

SCHEMA = "doc_id long, text string"


def sentence(rng, vocabulary):
    """A made-up language in which each word decides the next."""
    at = rng.randrange(len(vocabulary))
    words = []
    for _ in range(40):
        words.append(vocabulary[at % len(vocabulary)])
        at = at * 7 + 1 + rng.choice((0, 0, 0, 1))
        at %= len(vocabulary)
    return words


def test_held_out_text_is_likelier_than_its_shuffle(spark, rng, vocabulary):
    train = [(i, " ".join(sentence(rng, vocabulary))) for i in range(1500)]
    network, words = train_language_model(spark.createDataFrame(train, SCHEMA).repartition(3), passes=3)
    assert set(words) == set(vocabulary)
    held = [sentence(rng, vocabulary) for _ in range(60)]
    rows = [(i, " ".join(w)) for i, w in enumerate(held)] + [(100 + i, " ".join(rng.sample(w, 40))) for i, w in enumerate(held)]
    scores = {r.doc_id: r.mean_log_likelihood for r in score_fluency(spark.createDataFrame(rows, SCHEMA), network, words).collect()}
    assert np.mean([scores[i] > scores[100 + i] for i in range(60)]) > 0.95


def test_rare_words_differ_within_their_class(spark, rng):
    """Made-up words that all end alike, so that the network can't tell them apart."""
    common = [f"w{i}" for i in range(CLASSES)]
    texts = [" ".join([*rng.sample(common, 200), *["oftenish"] * 20, *["seldomish"] * (i % 10 == 0)]) for i in range(50)]
    model = train_language_model(spark.createDataFrame(list(enumerate(texts + common * 30)), SCHEMA))
    assert "seldomish" not in set(model[1])
    rows = [(i, f"w1 w2 {w} w3 w4") for i, w in enumerate(["seldomish", "neverish", "otherish"])]
    seldom, never, other = (r.log_likelihood for r in score_fluency(spark.createDataFrame(rows, SCHEMA), *model).orderBy("doc_id").collect())
    # Met 5 times and never: (5 + 0.5) / 0.5 times as likely.
    assert abs(seldom - never - np.log(11)) < 1e-6 and abs(never - other) < 1e-6


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, " ", "x"), (3, "one", "x"), (3, "one", "x"), (None, "long " * 9000, None)]
    df = spark.createDataFrame(rows, SCHEMA + ", n_words string")
    got = score_fluency(df, *train_language_model(df)).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in got) == [(0, 9000), (1, 0), (2, 0), (3, 1), (3, 1)]
    assert all((r.mean_log_likelihood is None) == (r.n_words == 0) for r in got)
    assert score_fluency(df.limit(0), *train_language_model(df.limit(0))).count() == 0


def test_log_probabilities_equal_plain_softmaxes():
    """The group's probability among 16 times the class's among the 16 of its group."""
    rng = np.random.default_rng(2)
    network = Network.new()
    network.bias += rng.normal(0, 1, network.bias.shape).astype(np.float32)
    context, target = rng.integers(0, CLASSES + 1, (4, 300)), rng.integers(0, CLASSES, 300)
    for i, found in enumerate(network.log_probabilities(context, target)):
        hidden = np.tanh(sum(network.seen[place][context[place][i]].astype(float) for place in range(4)))
        scores = np.exp([sum(h * w for h, w in zip(hidden, column)) + b for column, b in zip(network.out.T.astype(float), network.bias)])
        group, classes = target[i] // 16, scores[16:]
        within = classes[group * 16 : group * 16 + 16]
        assert abs(found - np.log(scores[group] / scores[:16].sum() * classes[target[i]] / within.sum())) < 1e-4
    both = np.repeat(context[:, :1], CLASSES, 1)
    assert abs(np.exp(network.log_probabilities(both, np.arange(CLASSES))).sum() - 1) < 1e-4


def test_gradient_is_the_slope_of_the_loss():
    """One step from fresh sums of squares moves every weight by the rate, against its slope."""
    rng = np.random.default_rng(3)
    context, target = rng.integers(0, CLASSES, (4, 200)), rng.integers(0, CLASSES, 200)
    network, moved = Network.new(), Network.new()
    squares = Network(*(np.zeros_like(x) for x in (network.seen, network.out, network.bias)))
    moved.learn(context, target, squares, 0.1)
    for name, at in (("out", (3, 16 + target[0])), ("bias", (target[1] // 16,)), ("seen", (2, context[2][5], 4))):
        slopes = []
        for change in (1e-2, -1e-2):
            other = Network.new()
            getattr(other, name)[at] += change
            slopes.append(-other.log_probabilities(context, target).astype(float).sum())
        slope = (slopes[0] - slopes[1]) / 2e-2
        assert abs(abs(slope) - np.sqrt(getattr(squares, name)[at])) < 0.02 * abs(slope) + 0.02
        assert np.sign(getattr(moved, name)[at] - getattr(network, name)[at]) == -np.sign(slope)


def test_gradient_step_lowers_the_loss():
    rng = np.random.default_rng(1)
    context, target = rng.integers(0, CLASSES, (4, 500)), rng.integers(0, CLASSES, 500)
    network = Network.new()
    before = network.log_probabilities(context, target).mean()
    squares = Network(*(np.zeros_like(x) for x in (network.seen, network.out, network.bias)))
    for _ in range(30):
        network.learn(context, target, squares, 0.1)
    assert network.log_probabilities(context, target).mean() > before + 0.5
