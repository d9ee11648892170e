-- uses: judged_frames
SELECT frame_id, symbol, price, volume, side, "timestamp"
FROM judged_frames
WHERE outcome IN ('trade', 'unsubscribed')
    AND symbol IN (SELECT symbol FROM products WHERE listing_status = 'online')
