-- uses: named_frames
SELECT uuid, frame_depth, frame_name FROM named_frames WHERE source = 'walker'
