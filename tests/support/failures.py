"""Fault injection for local-mode Spark sessions."""


def simulate_executor_loss(spark):
    """Drop all shuffle output and every second cached partition.

    Return the number of cached partitions dropped.
    """
    sc = spark._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    block_manager = sc.env().blockManager()
    shuffle_statuses = tracker.shuffleStatuses().valuesIterator()
    while shuffle_statuses.hasNext():
        shuffle_statuses.next().removeOutputsOnExecutor(sc.env().executorId())
    tracker.incrementEpoch()

    n_dropped = 0
    for rdd_info in sc.getRDDStorageInfo():
        for partition in range(0, rdd_info.numPartitions(), 2):
            block_id = spark._jvm.org.apache.spark.storage.RDDBlockId(
                rdd_info.id(), partition
            )
            block_manager.removeBlock(block_id, True)
            n_dropped += 1
    return n_dropped
