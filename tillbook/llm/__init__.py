"""Operations of a pipeline that prepares text corpora for model training."""
