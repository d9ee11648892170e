-- uses: normalize_feed_stream
SELECT * EXCLUDE (frame_id) FROM normalize_feed_stream
