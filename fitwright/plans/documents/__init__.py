"""Raw text jobs: vocabulary building, sentence extraction and language modeling."""
