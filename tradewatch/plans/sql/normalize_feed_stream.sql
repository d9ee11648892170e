-- uses: judged_frames
SELECT frame_id, symbol, price, volume, side, "timestamp" FROM judged_frames WHERE outcome = 'trade'
