SELECT DISTINCT source, poll_start,
    make_timestamptz(epoch_us(poll_start) - epoch_us(poll_start) % 600000000) AS snapshot_timestamp,
    epoch_us(poll_start) % 600000000 AS slot_offset_us
FROM feed_pages
