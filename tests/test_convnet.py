import numpy as np
from pyspark.sql import functions as F

from churnlens.operators import convnet as net
from churnlens.plans import network


def _rows(n, seed=1):
    """Images whose label depends on use of the third feature on neighbouring days."""
    rng = np.random.default_rng(seed)
    images = np.where(rng.random((n, 30, 10)) < 0.1, rng.integers(0, 256, (n, 30, 10)), 0)
    labels = rng.integers(0, 2, n)
    images[labels == 1, 1:5, 2] = 255
    return images, labels


def test_gradient_equals_finite_differences():
    layout = net.ImageNetwork(hidden=5)
    images, labels = _rows(6)
    images = images / 255
    weights = layout.start(3) + 0.01
    _, gradient = layout.loss_and_gradient(weights, images, labels)
    rng = np.random.default_rng(5)
    at = 0
    for shape in layout.shapes.values():
        size = int(np.prod(shape))
        for i in rng.integers(at, at + size, 12):
            moved = []
            for step in (1e-6, -1e-6):
                other = weights.copy()
                other[i] += step
                moved.append(layout.loss_and_gradient(other, images, labels)[0])
            assert abs(gradient[i] - (moved[0] - moved[1]) / 2e-6) < 1e-4 * (1 + abs(gradient[i]))
        at += size
    assert at == len(weights)


def test_filters_as_matrices_slide_over_every_place():
    rng = np.random.default_rng(2)
    filters, places = rng.normal(size=(net.DAYS, 3)), rng.normal(size=30)
    padded = np.pad(places, (net.DAYS_BEFORE, net.DAYS - 1 - net.DAYS_BEFORE))
    matrix = net._spread(filters, 30, net.DAYS_BEFORE)
    assert np.allclose(np.tensordot(places, matrix, 1), [padded[at:at + net.DAYS] @ filters for at in range(30)])
    assert np.array_equal(net._gathered(np.ones_like(matrix), net.DAYS, net.DAYS_BEFORE)[:, 0], [27, 28, 29, 30, 29, 28, 27])


def test_tasks_add_up_to_one_gradient(spark):
    layout = net.ImageNetwork()
    images, labels = _rows(50)
    rows = spark.createDataFrame([(i.ravel().tolist(), int(c)) for i, c in zip(images, labels)], "vec array<int>, label int")
    weights = layout.start(1)
    loss, gradient = layout.loss_and_gradient(weights, images / 255, labels)
    n, spread_loss, spread_gradient = net.gradient_sum(rows.repartition(7), layout, weights)
    assert n == 50 and np.isclose(loss, spread_loss) and np.allclose(gradient, spread_gradient)
    assert net.gradient_sum(rows.limit(0), layout, weights)[0] == 0


def test_training_learns_and_goes_on_from_written_weights(spark, tmp_path):
    images, labels = _rows(400)
    rows = spark.createDataFrame([(i.ravel().tolist(), int(c), k % net.STEPS) for k, (i, c) in enumerate(zip(images, labels))],
                                 "vec array<int>, label int, step int").repartition(2).cache()
    layout, whole, halves = net.ImageNetwork(), str(tmp_path / "whole"), str(tmp_path / "halves")
    losses = [net.train_epoch(spark, rows, layout, whole)[1] for _ in range(6)]
    assert losses[-1] < losses[0] / 2
    network._train(spark, rows, rows, 2, halves)
    history = network._train(spark, rows, rows, 6, halves).orderBy("epoch").collect()
    assert [h.epoch for h in history] == list(range(1, 7))
    assert np.allclose(net.load_weights(spark, halves)[2], net.load_weights(spark, whole)[2])
    assert history[-1].tp > 0.9 * history[-1].n_churned and history[-1].fp < 0.1 * history[-1].n_valid


def test_validation_counts_follow_from_each_other(spark, tiny, tmp_path):
    rows = network.image_net_validation(spark, tiny, epochs=2, target=str(tmp_path)).orderBy("epoch").collect()
    labels = network._labelled_part(spark, tiny, network._store(spark, tiny), "validation")
    assert [r.epoch for r in rows] == [1, 2]
    for r in rows:
        assert (r.n_valid, r.n_churned) == (labels.count(), labels.where("label = 1").count())
        right = r.tp + r.n_valid - r.n_churned - r.fp
        p, q = r.tp / (r.tp + r.fp + 1e-7), r.tp / (r.n_churned + 1e-7)
        assert np.allclose([r.accuracy, r.precision, r.recall, r.fmeasure], [right / r.n_valid, p, q, 2 * p * q / (p + q + 1e-7)])
    report = network.image_net_predict(spark, tiny, str(tmp_path)).first().asDict()
    assert report


def test_drawn_batches_train_a_saved_network(spark, tiny):
    rows = network.image_net_train(spark, tiny, epochs=1).collect()
    assert len(rows) == 1 and rows[0].loss > 0
    assert net.load_weights(spark, rows[0].model_path)[0] == 1
    assert network.minibatches(spark, tiny).where(F.col("label").isNull()).count() == 0
